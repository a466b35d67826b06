"""Warehouse dispatch transformations: shipments, sacks, paperwork and the resulting workload."""
