"""Structured Streaming jobs that incrementally update search results, the index and metrics."""
