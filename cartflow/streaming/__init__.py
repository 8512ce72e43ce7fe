"""Structured Streaming jobs over the order message stream."""
