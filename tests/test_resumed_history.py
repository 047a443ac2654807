"""History jobs that go on from stored state, and feeds stored as folders. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.sketches import approx_distinct
from starmart.operators.scd import apply_scd2, replace_version
from starmart.plans import audits, history
from starmart.plans.warehouse import PRODUCT_VERSIONS
from starmart.sources.files import read_source
from starmart.streaming.snapshots import SnapshotStore
from tests.test_small_cases import change, frame, product_dim

D = dt.date


def rows(df, *without):
    return sorted(map(tuple, df.drop(*without).collect()))


@pytest.mark.parametrize("parts", [0, 3])
def test_stream_reads_a_feed_stored_as_a_file_or_as_a_folder(spark, tmp_path, parts):
    dim = product_dim(spark)
    feed = frame(spark, "product_changes", [change("p1", D(2024, m, 1), 1, 100.0 + m, m) for m in (2, 3, 4)])
    folder = tmp_path / "product_changes.parquet"
    if parts:
        feed.repartition(parts).write.parquet(str(folder))
    else:
        feed.toPandas().to_parquet(folder, coerce_timestamps="us")
    store = SnapshotStore(spark, str(tmp_path / "state"))
    args = (spark, str(tmp_path), store, dim, str(tmp_path / "checkpoint"), "product_changes*.parquet")
    once = apply_scd2(dim, feed, PRODUCT_VERSIONS)
    assert rows(history.stream_product_changes(*args), "product_unique_id") == rows(once, "product_unique_id")
    if parts:
        # A late change arrives while the stream is stopped; one row is delivered again.
        late = frame(spark, "product_changes", [change("p1", D(2024, 1, 15), 1, 9.0, 9), change("p1", D(2024, 4, 1), 1, 104.0, 4)])
        late.write.mode("append").parquet(str(folder))
        both = apply_scd2(dim, feed.unionByName(late), PRODUCT_VERSIONS)
        assert rows(history.stream_product_changes(*args), "product_unique_id") == rows(both, "product_unique_id")
        # With a new checkpoint all files come again and change nothing.
        again = history.stream_product_changes(*args[:4], str(tmp_path / "other"), args[5])
        assert rows(again, "product_unique_id") == rows(both, "product_unique_id")


def test_resumed_daily_batches_apply_late_changes_with_new_keys(spark, tmp_path):
    dim = product_dim(spark)
    first = frame(spark, "product_changes", [change("p1", D(2024, 3, 1), 1, 300.0, 1)])
    later = frame(spark, "product_changes", [change("p1", D(2024, 2, 1), 1, 200.0, 2), change("p2", D(2024, 4, 1), 1, 1.0, 3)])
    store = SnapshotStore(spark, str(tmp_path / "daily"))
    history.apply_in_daily_batches(store, dim, first)
    resumed = history.apply_in_daily_batches(store, dim, later)
    once = apply_scd2(dim, first.unionByName(later), PRODUCT_VERSIONS)
    assert rows(resumed, "product_unique_id") == rows(once, "product_unique_id")
    assert resumed.select("product_unique_id").distinct().count() == resumed.count()


def test_daily_batches_store_unchanged_products_once(spark, tmp_path):
    dim = product_dim(spark)
    other = dim.withColumns({"product_id": F.lit("p2"), "product_unique_id": F.col("product_unique_id") + 1})
    dim = dim.unionByName(other)
    feed = frame(spark, "product_changes", [change("p1", D(2024, m, 1), 1, 100.0 + m, m) for m in (2, 3)])
    store = SnapshotStore(spark, str(tmp_path / "daily"))
    result = history.apply_in_daily_batches(store, dim, feed)
    assert rows(result) == rows(store.current()) == rows(apply_scd2(dim, feed, PRODUCT_VERSIONS))
    folders = [spark.read.parquet(str(folder)) for folder in (tmp_path / "daily").glob("batch=*")]
    with_others = [folder for folder in folders if not folder.where("product_id <> 'p1'").isEmpty()]
    assert len(folders) == 3 and len(with_others) == 1


def test_second_replacement_on_one_day_makes_a_version(spark):
    dim = product_dim(spark)
    values = dim.where("product_id = 'p1'").select(*PRODUCT_VERSIONS.attributes)
    twice = dim
    for _ in range(2):
        twice = replace_version(twice, PRODUCT_VERSIONS, "p1", values, "2024-02-01")
    assert twice.count() == dim.count() + 2
    assert twice.where("product_id = 'p1' and current_flag = 'Y'").first().change_seq == 2


def test_rows_marked_as_unchanged_make_no_version(spark):
    dim = product_dim(spark)
    feed = [change("p1", D(9999, 12, 31), 1, 5.0, 1), change("p1", None, 1, 6.0, 2), change("p1", D(2024, 2, 1), 1, 7.0, 3)]
    result = apply_scd2(dim, frame(spark, "product_changes", feed), PRODUCT_VERSIONS)
    assert result.count() == dim.count() + 1
    assert result.where("product_id = 'p1' and current_flag = 'Y'").first().rowstartdate == D(2024, 2, 1)


def test_profiles_show_stored_columns_and_staging_refuses_renamed_ones(spark, tmp_path):
    spark.range(3).selectExpr("id as code").write.parquet(str(tmp_path / "category_names.parquet"))
    stored = {"category_names": audits.stored_source(spark, str(tmp_path), "category_names")}
    assert [tuple(r) for r in audits.profile_columns(spark, stored).collect()] == [("category_names", 1, "code", "bigint")]
    assert audits.profile_shape(stored).first().column_count == 1
    with pytest.raises(ValueError, match="lacks the columns"):
        read_source(spark, str(tmp_path), "category_names")


def test_approximate_counts_include_empty_text(spark):
    df = spark.createDataFrame([("",), ("x",), (None,), ("x",)], "v string")
    assert df.agg(approx_distinct("v")).first()[0] == 2
