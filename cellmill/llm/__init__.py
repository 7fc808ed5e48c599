"""Text corpus preparation for language model training: filtering, deduplication, scanning and packing.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in the
library depends on this package.
"""
