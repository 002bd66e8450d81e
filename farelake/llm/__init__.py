"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text``) or web pages; ``queries`` binds them to a data folder. Nothing else
in the library depends on this subpackage.
"""
