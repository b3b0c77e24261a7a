"""Runnable jobs.

Every public function here takes a Spark session and the directory containing the railway tables,
and returns its result as a DataFrame. Jobs that write tables also take ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module contains DuckDB reference queries for the corresponding jobs, run with their
default arguments. The tests compare job output against these queries.
"""
