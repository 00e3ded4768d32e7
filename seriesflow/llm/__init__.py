"""Operators that prepare a text corpus for language-model training: filter, deduplicate, tokenize, pack.

They take a DataFrame with an integer `doc_id` column and a `text` column. Nothing else in the library imports them.
"""
