"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id, text,
source, ...``); ``queries`` applies them to a folder of Parquet tables.
"""
