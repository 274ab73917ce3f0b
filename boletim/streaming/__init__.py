"""Structured Streaming jobs over arriving raw extracts."""
