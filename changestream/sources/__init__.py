"""Data sources and sinks: files, topics, keyed stores and the catalog."""
