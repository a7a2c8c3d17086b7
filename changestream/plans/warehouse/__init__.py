"""Reporting and maintenance queries for the archived counts and flags."""
