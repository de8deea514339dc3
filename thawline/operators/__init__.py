"""Operators that take and return DataFrames.

They share a few schemas:

- cells: (`user_id`, `doc_id`, `edits`), one row per pair with at least one edit;
- matrix: (`row_id`, `col_id`, `value`), a sparse matrix in which missing entries are 0;
- factors: an ID column and `vec`, an `array<double>` with one weight per topic;
- ranking: (`user_id`, 1-based `pos`, `doc_id`), usually with a `score`.
"""
