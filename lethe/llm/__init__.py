"""Operators that prepare text corpora for training language models.

Each operator takes a ``documents`` table with a ``doc_id`` and a ``text`` column (further
columns are ignored or passed on, as its docstring says) and returns a DataFrame. ``jobs``
applies them to the tables of a folder.
"""
