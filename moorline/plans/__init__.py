"""Pipelines and jobs built from the operators.

Each job takes a ``SparkSession`` and the folder holding the tables (each
stored as ``<name>.parquet``) and returns a DataFrame.
"""
