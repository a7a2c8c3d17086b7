"""Batch and streaming analytics on PySpark for the change feed of a collaborative site."""

__version__ = "0.2.0"
