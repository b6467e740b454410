"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data directory contains one ``{table}.parquet`` per table and is treated as read-only; queries that run a
job use a working copy in the shared scratch directory. The ``*_sql`` modules define equivalent queries in
DuckDB SQL, which the tests use as an independent reference implementation.
"""
