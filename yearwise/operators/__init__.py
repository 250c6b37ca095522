"""Reusable DataFrame operators: preparation, comparisons, yearly series, statistics."""
