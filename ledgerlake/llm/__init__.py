"""Operators that prepare text corpora for language-model training: filtering, de-duplication, mixing, packing, search.

Each module holds one operator with DataFrames in and out. ``jobs`` applies them to stored tables. The operators rely
on two settings that any cluster has: ``spark.checkpoint.dir`` names a folder all executors share, and adaptive
execution splits skewed joins.
"""
