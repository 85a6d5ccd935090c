"""Preparation of text corpora for language-model training.

Each module holds one operator that takes a DataFrame of documents or web
pages and returns a DataFrame; ``queries`` applies each of them to a folder of
Parquet tables.  Operators select the columns they name and ignore all others,
so extra columns never clash with theirs.
"""
