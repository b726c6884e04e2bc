"""Readers for REST resources, JSON files, the landing zone and bucket listings."""
