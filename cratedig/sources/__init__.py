"""Readers for the landing tables, a remote fetcher, and output locations."""
