"""Built-in jobs that run against a data directory.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take ``root``, the output
directory, which defaults to a new directory under ``spark.checkpoint.dir``.

A job module's companion ``*_sql`` module holds equivalent DuckDB queries, which the tests use for expected results.
"""
