"""Scalar functions for paths, dates, identifiers, HTTP statuses, JSON strings and place names."""
