"""Structured Streaming jobs over the live feed, the corrections and the downloads."""
