"""Preparing text corpora for language-model training: extraction, deduplication, quality, mixing, tokens."""
