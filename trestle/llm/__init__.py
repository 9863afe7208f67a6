"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes DataFrames and returns DataFrames, and beside it
the query that applies the operator to a folder of tables.
"""
