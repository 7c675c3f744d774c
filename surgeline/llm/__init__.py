"""Operators for preparing text corpora: scoring, extraction, deduplication, search, packing and sharding."""
