"""Predefined queries over a directory containing the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to a
new directory under the session's shared checkpoint directory and return the job's output. Each
``*_sql`` module provides DuckDB SQL equivalents of its sibling module's queries for testing.
"""
