"""Operators that turn a raw corpus into training data for a language model.

They take and return DataFrames. Documents have an integer `doc_id` and a `text` column. Each operator
reads only its documented columns, so other columns may have any name. Nothing else in the library
imports this package.
"""
