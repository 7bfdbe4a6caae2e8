"""Predefined queries over a data directory. Each is a function ``(spark, data_dir) -> DataFrame``.

The data directory holds the tables defined in ``covey.sources.layouts`` as ``<name>.parquet``. Queries that run a
job with output tables write to a new directory under ``spark.checkpoint.dir``; call the job directly to choose
the output path.

Constants named ``..._SQL`` hold the equivalent DuckDB SQL, over views named after the tables. The tests
compare each query's result with this reference SQL.
"""
