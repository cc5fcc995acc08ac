"""Predefined jobs and reports over a data folder, each a function of `(spark, data_dir)`.

The data folder holds the input tables as `<name>.parquet` and is never modified. Jobs that write
use a new lake under `spark.checkpoint.dir`, so all of them are safe to run on real data.
"""
