"""Structured Streaming jobs over response records as they land."""
