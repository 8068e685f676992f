"""Preparation of training text: extraction, filtering, deduplication, tokenising and packing."""
