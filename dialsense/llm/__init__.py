"""Operators that prepare text corpora for training language models, one module each.

Every module holds its operator (a function on DataFrames) and one job of
(spark, tables_dir) that applies it to the whole ``documents`` table.
"""
