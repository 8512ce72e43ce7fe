"""Readers for the order job's tables and message streams."""
