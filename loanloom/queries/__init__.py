"""Predefined queries: each takes a SparkSession and a directory of tables and returns a DataFrame.

Queries that write data use a new scratch directory. Each constant ending in ``_SQL`` is the
DuckDB SQL equivalent of the query above it, and the tests compare their results.
"""
