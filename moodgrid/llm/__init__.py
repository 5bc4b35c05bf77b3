"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. Documents are rows with an integer ``doc_id`` and a
``text`` column. Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
