"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write to
a new directory in the shared scratch space and return the job's output. The ``*_sql`` modules
provide equivalent DuckDB SQL to validate the results independently.
"""
