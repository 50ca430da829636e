"""Operators for preparing text corpora: cleaning, deduplication, scanning, scoring and encoding."""
