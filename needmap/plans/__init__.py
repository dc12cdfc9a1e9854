"""Spark jobs. Each takes a SparkSession and the input data directory and returns its result as a DataFrame.

Jobs that publish files also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
