"""Deduplication of repeated passages, repeated lines and near-duplicates."""
