"""Preparation of language-model training data: filters, deduplication, scoring, packing and formats."""
