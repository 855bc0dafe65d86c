"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write tables also take an ``output_dir``. If it is omitted, they write to the
checkpoint directory, where the output is retained until the application ends. ``sql/`` contains a
plain SQL equivalent of each query, and the tests compare their results.
"""
