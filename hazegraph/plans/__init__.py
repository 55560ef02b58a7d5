"""Batch jobs and reports, grouped by subject.

Each is a function that takes DataFrames, paired with a catalog query that takes (spark, data_dir)
and runs it on the landed tables.
"""
