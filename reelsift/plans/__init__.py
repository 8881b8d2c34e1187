"""Runnable queries and jobs. Each takes a SparkSession and data directory and returns a DataFrame.

Jobs that also write tables or reports accept ``output_dir``. If it is omitted, they write to a new
directory in the shared scratch space.
"""
