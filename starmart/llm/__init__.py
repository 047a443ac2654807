"""Operators that prepare text corpora and vectors for training language models.

Each module holds one operator with a general interface and the job that applies it to a stored
table. Jobs take ``(spark, root)`` and read ``<root>/<table>.parquet``.
"""
