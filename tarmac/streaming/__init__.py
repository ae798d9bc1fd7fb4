"""Structured Streaming jobs over arriving booking records."""
