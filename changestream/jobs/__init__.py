"""Batch jobs that modify persistent state: warehouse reports and store maintenance."""
