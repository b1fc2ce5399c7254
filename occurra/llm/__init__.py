"""Operators that prepare text corpora for training: filters, deduplication, redaction, tokenisation and packing."""
