"""Operators that prepare text, pages and vectors for training language models.

Nothing else in the library imports this subpackage.
"""
