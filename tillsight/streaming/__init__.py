"""Structured Streaming jobs that incrementally update stored results as invoice lines arrive."""
