"""Corpus-wide line deduplication by exact match or bounded edit distance."""
