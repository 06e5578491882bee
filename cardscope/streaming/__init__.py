"""Structured Streaming jobs that incrementally update card tables as purchases arrive."""
