"""Predefined queries over a directory of source tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write intermediate tables use a new path under the session's shared directory. Each query
module has a matching ``*_sql`` module of equivalent DuckDB SQL, which the tests use as a reference.
"""
