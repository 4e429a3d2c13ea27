"""Batch jobs. Each takes a SparkSession and the raw feed directory, and returns its result as a DataFrame.

Jobs that write tables take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each `*_sql` module holds DuckDB reference queries for the matching job module; the tests compare their results.
"""
