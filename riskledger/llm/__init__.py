"""Operators that prepare text corpora for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in the library depends on
this package.
"""
