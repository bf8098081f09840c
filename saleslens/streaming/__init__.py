"""Streaming jobs and the utilities to start, stop and replay them.

Each module defines jobs that can consume any topic, then named queries that run them over a data
folder's archived topics. A ``.sql`` file is the DuckDB reference for a query's final result.
"""
