"""Operators that prepare a text corpus for training language models.

Each module implements all or part of one DataFrame operator. ``jobs`` applies them to the tables
in a data directory. Nothing else in the library depends on this package.
"""
