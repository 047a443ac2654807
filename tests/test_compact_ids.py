"""Identifiers packed as bytes: nothing is lost, and less data moves. All values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.functions.compact import pack_ids, to_bytes, unpack_ids
from starmart.operators.dimensions import new_members


def test_every_text_comes_back_and_stays_distinct(spark):
    texts = ["", "a", "ab", "AB", "aB", "abc", "616263", "0", "00", "01", "ab\n", " ab", "é", "\u0000", "f" * 32, "F" * 32, "order-1", None]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "order_id string, n int")
    packed = pack_ids(df)
    assert packed.select("order_id").distinct().count() == len(texts)
    assert {r.n: r.order_id for r in unpack_ids(packed).collect()} == dict(enumerate(texts))


def test_digests_take_half_the_space(spark):
    df = spark.range(100).select(F.md5(F.col("id").cast("string")).alias("order_id"))
    assert df.agg(F.max(F.length(to_bytes(F.col("order_id"))))).first()[0] == 17


def test_new_members_compare_nulls_as_equal_and_count_once(spark):
    schema = "seller_id string, city string"
    stored = spark.createDataFrame([("ab", None), (None, "x"), ("cd", "y"), ("cd", "y")], schema)
    staged = spark.createDataFrame([("ab", None), (None, "x"), ("AB", None), ("AB", None), (None, None), ("cd", "z")], schema)
    found = new_members(stored, staged, ["seller_id", "city"]).collect()
    assert sorted(map(tuple, found), key=str) == sorted([("AB", None), (None, None), ("cd", "z")], key=str)
    assert new_members(staged, staged, ["seller_id", "city"]).isEmpty()
