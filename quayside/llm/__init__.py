"""Operators that prepare text for training language models: filtering, deduplication, search and encoding.

Nothing else in Quayside depends on this package.
"""
