"""Structured Streaming jobs that incrementally update stored tables. Late data is never dropped."""
