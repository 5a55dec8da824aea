"""Preparation of language-model training data: tokenizing, filtering, deduplication and extraction."""
