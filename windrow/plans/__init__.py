"""Predefined jobs that run on a directory of tables.

A job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write tables
also take ``out_dir``, which defaults to shared scratch space. Keyword arguments default to the
wind-farm fleet described in ``fleet``.

Each module has a companion ``<module>_sql`` with DuckDB reference queries for those defaults. The
tests check the jobs' results against these queries.
"""
