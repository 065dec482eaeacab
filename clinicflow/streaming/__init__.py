"""Continuous ingest of newline-delimited landing data."""
