"""The warehouse's batch jobs, organized by subject area.

Each module defines DataFrame transformations, followed by the jobs that run them. A job takes a SparkSession
and the source table directory and returns its result. Jobs that write also take an ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
