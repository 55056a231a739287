"""Batch jobs.

A job is a function that takes ``(spark, data_dir, ...)`` and returns a DataFrame. ``data_dir`` holds the input tables
(see ``sources.tables``). Jobs that persist data also take ``lake_root``. A job's transformation is a separate
DataFrame function wherever it can be reused by another job or with other inputs.
"""
