"""Predefined queries over a directory of input tables. Each takes ``(spark, data_dir)``.

Queries that run a job write its tables to a new directory under ``spark.checkpoint.dir`` and return
the stored result. The ``*_SQL`` constant next to a query is its DuckDB SQL equivalent, and the
tests check that both produce the same result.
"""
