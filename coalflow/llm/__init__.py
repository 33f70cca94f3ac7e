"""Preparation of training text at corpus scale: scoring, deduplication, pseudonyms, tokens and packing."""
