"""Structured Streaming maintenance of history dimensions."""
