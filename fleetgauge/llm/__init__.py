"""Prepare text for training language models: extract, filter, deduplicate, search, mix, format and pack it.

Operators read the input columns listed in their docstrings and ignore all other columns,
regardless of name. `queries` applies each operator to the tables in a data directory.
"""
