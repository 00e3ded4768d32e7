"""Predefined queries and jobs.

Each takes a SparkSession and a data directory and returns a DataFrame. Jobs that write data also take
an `output` location, which defaults to a new directory under `spark.checkpoint.dir`.
"""
