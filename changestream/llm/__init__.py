"""Operators that turn a raw corpus into training data for language models.

They take and return DataFrames. Documents have an integer ``doc_id`` column and a ``text`` column.
"""
