"""Datasets displayed on the dashboard."""
