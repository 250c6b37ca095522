"""Operators for preparing text corpora: deduplication, filtering, mixing, counting, archiving."""
