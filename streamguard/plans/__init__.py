"""Predefined queries over a feed archive. Each takes a SparkSession and the archive directory.

A query that writes tables or checkpoints also takes a `work_dir`; see `run.QueryRun`.
"""
