"""Batch jobs, grouped by subject area.

A job is a function of ``(spark, data_dir, ...)`` that returns a DataFrame. It passes the tables
in ``data_dir`` to the transformations defined alongside it, which take DataFrames and can be used
independently.
"""
