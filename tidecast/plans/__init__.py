"""Predefined batch jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write reports, tables
or models also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
