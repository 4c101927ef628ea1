"""Operators for preparing language-model training text: scoring, deduplication, search, packing,
filtering and tokenizing of document tables."""
