"""Structured Streaming jobs over landed refresh pages and the report export."""
