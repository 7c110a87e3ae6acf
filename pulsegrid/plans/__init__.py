"""Batch jobs.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that persist
tables or models also accept ``output_dir``, which defaults to a new scratch directory.
"""
