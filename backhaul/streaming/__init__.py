"""Structured Streaming jobs.

A ``start_...`` function takes streaming DataFrames and returns the running query. By default the
query processes the available data and stops, which suits scheduled runs; with a trigger interval
(``every``) it keeps running. Its checkpoint is stored in ``output_dir``, so restarting with the
same folder resumes the query. A ``stream_...`` job runs one such query on the tables in a data
folder and returns the stored output.
"""
