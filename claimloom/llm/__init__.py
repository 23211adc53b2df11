"""Operators that prepare a text corpus for language-model training.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Nothing else in claimloom imports this package.
"""
