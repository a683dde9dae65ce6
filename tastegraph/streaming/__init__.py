"""Structured Streaming jobs that keep rating-derived tables current."""
