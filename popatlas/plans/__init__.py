"""Batch jobs.

Every job takes a Spark session and ``source``, the directory of its input tables, and returns its report as a
DataFrame. Jobs that also write tables take ``output``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
