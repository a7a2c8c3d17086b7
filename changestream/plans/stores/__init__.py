"""Queries on the keyed raw store and its wire format."""
