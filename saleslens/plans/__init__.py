"""Batch jobs, grouped by domain.

Each module defines source-independent DataFrame transformations, followed by its named queries:
functions of ``(spark, data_dir)`` that run them on a data directory. A ``.sql`` file next to a
module contains the equivalent DuckDB query, and the tests check that both return the same result.
"""
