"""Structured Streaming jobs over landing corpus files."""
