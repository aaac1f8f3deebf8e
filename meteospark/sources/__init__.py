"""Readers for landed tables, CSV exports and downloaded files."""
