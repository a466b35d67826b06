"""Shared corpus operator utilities: Arrow batches, salted groups, spans, connected components."""
