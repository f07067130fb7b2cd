"""Streaming loads and aggregates over arriving plan records and plan-file lines."""
