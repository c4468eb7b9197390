"""Corpus preparation for language-model training: filters, deduplication, token counts, packing and scoring."""
