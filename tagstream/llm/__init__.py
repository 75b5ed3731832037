"""Corpus preparation for language models: deduplication, cleaning, scoring, packing."""
