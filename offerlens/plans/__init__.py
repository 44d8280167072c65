"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write stages also
take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module contains DuckDB reference queries for the corresponding job module. The tests
compare their results, and the SQL also serves as the exact specification of each job's output.
"""
