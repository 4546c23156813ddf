"""Readers and writers for feed files, catalogue tables, the vector index, metrics and models."""
