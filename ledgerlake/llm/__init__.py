"""Operators that prepare a text corpus for training language models.

Each module holds one operator on a DataFrame with at least `doc_id` and `text`; `jobs` binds
them to the tables of a folder. Nothing else in the library imports this subpackage.
"""
