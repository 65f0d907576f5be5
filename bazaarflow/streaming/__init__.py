"""Structured Streaming jobs over the daily order update files."""
