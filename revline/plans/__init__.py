"""Whole queries and jobs: each function takes (spark, folder) and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``.
"""
