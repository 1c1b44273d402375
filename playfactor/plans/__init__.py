"""Spark jobs. Each takes ``(spark, data_dir, settings)``, writes its outputs and returns its result.

Each ``*_sql`` module defines the expected results of the corresponding jobs in plain DuckDB SQL.
These queries are a readable reference that the tests compare the jobs against; no job runs them.
"""
