"""Text corpus preparation for language model training: scoring, filtering, deduplication, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. Other columns may have any name, but output columns
overwrite input columns of the same name. Nothing outside this package depends on it.
"""
