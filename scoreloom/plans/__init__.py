"""Batch jobs. Each takes a SparkSession and a season's data directory and returns a DataFrame.

A job that writes its result takes the destination as ``output`` and returns the rows as written.
If ``output`` is omitted, it writes to a new directory under ``spark.checkpoint.dir``.
"""
