"""Batch jobs, grouped by subject area.

Each module defines DataFrame transformations, each with a named query that takes
``(spark, data_dir)`` and runs it on the tables in that directory. Queries that write accept an
optional ``output`` directory, defaulting to a new one under ``spark.checkpoint.dir``. A ``.sql``
file named after a query holds the equivalent DuckDB SQL, and the tests compare the two results.
"""
