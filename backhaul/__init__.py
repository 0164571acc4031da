"""Reconcile order and return feeds on Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources``
readers and sinks, ``plans`` the batch jobs and ``streaming`` the Structured Streaming jobs.
"""

__version__ = "0.1.0"
