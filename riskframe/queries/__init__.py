"""Predefined queries over a directory of Parquet tables, each a function of (spark, data_dir).

Queries that run a job write its output to a new directory under the session's checkpoint
directory. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the
tests use as an independent reference implementation.
"""
