"""Structured Streaming jobs over the order and return feeds."""
