"""Batch aggregations of change counts per namespace and user over time."""
