"""Structured Streaming jobs over the request and change feeds."""
