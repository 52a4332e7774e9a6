"""Preparation of language-model training data: screening, cleaning, deduplication, packing."""
