"""Prepares a text corpus for training: filter, deduplicate, mask secrets, mix sources, encode.

Every stage takes (spark, docs, root) and returns a table. All but the last return the columns of
``documents``. ``run`` stores each stage's result and reads it again as the next one's input, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import mixing, quality_rules, secret_scan, segmentations, simhash
from starmart.llm.tables import store
from starmart.sources.files import source_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_first(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as its source's target weight asks for."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Distinct sampled segmentations of every document into vocabulary pieces."""
    return segmentations.encode(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("segmentation", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``<root>/documents.parquet``; returns the last stage's stored table."""
    docs = spark.read.parquet(source_path(root, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
