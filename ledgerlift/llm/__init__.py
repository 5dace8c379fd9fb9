"""Operators for cleaning, deduplicating and packing a text corpus for model training."""
