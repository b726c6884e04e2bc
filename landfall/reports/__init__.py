"""Operational reports on payloads, source API behaviour and the landing bucket."""
