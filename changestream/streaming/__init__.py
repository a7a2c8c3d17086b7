"""Structured Streaming jobs. Each processes all available data and returns, or keeps running with ``follow=True``."""
