"""Predefined queries: functions of (`spark`, `input_dir`) that run an operator or job with its defaults.

Queries that write output use a new directory under `spark.checkpoint.dir`; call the job in
`thawline.plans` directly to choose the directory. Each module has a matching `*_sql.py` with the
DuckDB reference SQL that the tests use to compute the exact expected results.
"""
