"""Structured Streaming jobs that incrementally update the clinical tables as records arrive."""
