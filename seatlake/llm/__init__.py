"""Preparing text corpora: filtering, deduplication, mixing and sharding of documents."""
