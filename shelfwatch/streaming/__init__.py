"""Structured Streaming jobs over landing snapshot files."""
