"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Each operator's
docstring describes how it handles edge cases. See ``README.md`` in this package for a guide.
"""
