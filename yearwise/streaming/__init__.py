"""Structured Streaming jobs that keep deduplicated tables and aggregates current."""
