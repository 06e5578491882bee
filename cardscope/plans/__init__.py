"""Batch jobs over the card, purchase and merchant tables.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``x_sql`` module holds the DuckDB reference
queries that the tests use to verify the jobs in module ``x``.
"""
