"""Structured Streaming jobs that incrementally update predictions, counts and metrics."""
