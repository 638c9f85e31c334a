"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that also write tables or models take an ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
