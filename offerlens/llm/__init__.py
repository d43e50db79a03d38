"""Preparation of text corpora: filtering, deduplication, mixing, sharding and archives."""
