"""Prebuilt jobs. Each takes a SparkSession and a directory of shop tables and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module contains DuckDB reference queries for the
corresponding jobs, and the tests compare the Spark results against them.
"""
