"""Predefined jobs that run against a directory of Parquet tables.

Each job takes ``(spark, data_dir)`` plus optional keyword settings and returns a flat DataFrame.
Jobs that write or publish output use a new directory under ``spark.checkpoint.dir`` and return
the written data. ``catalog`` lists all jobs. The ``*_sql`` modules provide independent DuckDB SQL
reference implementations for the default settings, used by the tests.
"""
