"""Preparing text corpora for training language models: filters, deduplication, token counts and files."""
