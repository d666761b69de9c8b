"""Predefined jobs: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that persist data also take ``output_dir``, which defaults to a new directory in the shared
workspace. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
