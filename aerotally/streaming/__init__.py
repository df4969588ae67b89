"""Structured Streaming jobs that incrementally update tables as downloads and releases arrive."""
