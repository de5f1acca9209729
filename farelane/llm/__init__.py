"""Preparation of text corpora for language-model training.

Deduplication, filtering, tokenising and packing of document tables, and exact
vector search. Every module holds one operator: functions that take and return
DataFrames, and a ``*_job(spark, root)`` function that applies it to the tables
``{root}/{name}.parquet``.
"""
