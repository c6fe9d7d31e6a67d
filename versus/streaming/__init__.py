"""Structured Streaming jobs over arriving requests and tag lookups."""
