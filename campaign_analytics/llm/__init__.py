"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``)
or of vectors; ``jobs`` applies the operators to the tables of a data folder.
"""
