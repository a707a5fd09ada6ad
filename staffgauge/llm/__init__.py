"""Operators that prepare text corpora for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Each operator's docstring describes how it
handles nulls, empty and long texts, ties, duplicate rows, empty tables and extra columns.
"""
