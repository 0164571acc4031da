"""Batch jobs, grouped by purpose.

Each module has functions that implement the logic on DataFrames or explicit paths, and jobs of the
form ``job(spark, data_dir, ...)`` that run them on the tables in a data directory. A job that
writes output takes ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A ``JOB.sql`` file next to a module expresses that job's result in SQL.
"""
