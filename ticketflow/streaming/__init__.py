"""Structured Streaming jobs over the ticket store."""
