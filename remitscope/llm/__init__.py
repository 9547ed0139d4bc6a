"""Prepare text corpora for training language models.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Each operator documents how it handles null ids and texts. The ``jobs`` module applies them to the
tables in a data directory.
"""
