"""Operators for preparing language model training data from a text corpus.

This package requires the ``llm`` extra. Nothing else in the library depends on it.
"""
