"""Reusable table operators: quality rules, deduplication, skew-safe windows, joins."""
