"""Batch jobs and reports.

Functions named `run_*` take input and output paths. Functions that take `(spark, data_dir)` are
predefined queries over a directory containing the standard tables. Each `*_sql` module provides
DuckDB SQL reference implementations of the matching module's queries, for comparison in tests.
"""
