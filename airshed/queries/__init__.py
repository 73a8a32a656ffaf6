"""Predefined analyses and jobs that run against a data directory.

Each is a function of `(spark, data_dir)` that returns a DataFrame. `data_dir` holds the tables in
`airshed.schema.TABLE_SCHEMAS` as `<name>.parquet`. Queries that write output also take an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Constants ending in `_SQL` are independent reference implementations of the queries in DuckDB SQL.
The tests compare the Spark and DuckDB results.
"""
