"""Operators that turn a crawled corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, its operators expect a bigint
``doc_id`` and a ``text`` column. Other columns are ignored or passed through, regardless of their names.
"""
