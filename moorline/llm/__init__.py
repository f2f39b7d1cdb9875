"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to stored tables. Rows keep every input column. Where an
operator adds a column whose name the input already uses, the added one
replaces it.
"""
