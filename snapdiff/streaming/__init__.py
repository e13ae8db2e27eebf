"""Structured Streaming jobs over a change feed."""
