"""Structured Streaming jobs that keep the rating tables current as ratings arrive."""
