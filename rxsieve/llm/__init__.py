"""Corpus preparation for language-model training: filtering, deduplication, tokenization, packing and search."""
