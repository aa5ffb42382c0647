"""Operators that prepare text corpora for training language models: scoring, filters, near-duplicate removal,
tokenisation, sharding and web archives.

Each module holds one operator with a general interface and a query of ``(spark, data_dir)`` that applies it to a
whole table. Nothing outside this package imports it.
"""
