"""Operators for preparing text corpora: filtering, deduplication, tokenising,
packing, sanitising and vector search.

Every operator takes DataFrames and returns DataFrames. Columns that an
operator does not name are ignored, so extra columns never clash with its own.
"""
