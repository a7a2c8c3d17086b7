"""Stateful streaming queries that process a backlog and read the results from their sinks."""
