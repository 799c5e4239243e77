"""Preparation of training text: cleaning, deduplication, mixing and packing of document tables."""
