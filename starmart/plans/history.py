"""History of the product and customer dimensions, from batch or streaming change feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.quality import union_all
from starmart.operators.scd import OPEN_END, PriorValueSpec, apply_scd2, apply_scd3, keyed_versions, merge_versions, replays
from starmart.plans.warehouse import PRODUCT_VERSIONS
from starmart.sources.files import load_csv
from starmart.sources.schemas import PRODUCT_STAGING, SOURCES
from starmart.streaming import maintain
from starmart.streaming.snapshots import SnapshotStore

CUSTOMER_CITY = PriorValueSpec(natural_key="customer_id", tracked="customer_city")
PRODUCT_CHANGE_IDENTITY = ["product_id", "change_date", "change_seq"]
CUSTOMER_MOVE_IDENTITY = ["customer_id", "change_date", "change_seq"]


def apply_product_changes(dim: DataFrame, changes: DataFrame) -> DataFrame:
    return apply_scd2(dim, changes, PRODUCT_VERSIONS)


def apply_customer_moves(dim: DataFrame, moves: DataFrame, keep_state: bool = False) -> DataFrame:
    return apply_scd3(dim, moves, CUSTOMER_CITY, keep_state)


# A line of a change file: the product, then the change, whose date is text in one of two spellings.
CHANGE_FILE = T.StructType(
    [
        *PRODUCT_STAGING.fields,
        T.StructField("change_id", T.LongType()),
        T.StructField("change_date", T.StringType()),
        T.StructField("change_seq", T.LongType()),
    ]
)
DATE_SPELLINGS = ("yyyy-MM-dd", "M/d/yyyy")


def load_change_file(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The changes in a folder of text files; lines whose date can't be read go to quarantine.

    One pass over the text sorts every line into a folder of its own under ``out_dir``:
    ``status=change``, ``status=unchanged`` (no date, or the open end 9999-12-31 in either spelling) or
    ``status=quarantined`` (the date names no day; its text is kept in ``date_text``).
    """
    lines = load_csv(spark, folder, CHANGE_FILE).withColumnRenamed("change_date", "date_text")
    day = F.coalesce(*[F.try_to_date("date_text", spelling) for spelling in DATE_SPELLINGS])
    status = (
        F.when(F.col("date_text").isNull() | (F.col("change_date") == F.lit(OPEN_END)), "unchanged")
        .when(F.col("change_date").isNull(), "quarantined")
        .otherwise("change")
    )
    sorted_lines = lines.withColumn("change_date", day).withColumn("status", status)
    sorted_lines.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    stored = spark.read.schema(sorted_lines.schema).parquet(out_dir)
    return stored.where(F.col("status") == "change").select(*CHANGE_FILE.names)


def apply_in_daily_batches(store: SnapshotStore, initial: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the feed one change date at a time, each day to the previous day's snapshot.

    Changes that the last stored snapshot already holds are left out, whatever their date, so a
    resumed run applies late changes too and goes on after an interruption. The new versions are
    keyed once, above the snapshot's largest key in (date, product, sequence) order, which gives
    every day's versions the keys that day-by-day numbering would. Each day then merges its
    versions into the previous snapshot and stores the result. Products without a change on any of
    the days are stored once, for all of these snapshots. The loop runs over distinct change
    dates (bounded by the calendar, not by the data); a snapshot is numbered by its day, or after
    the last one where a late day follows it.
    """
    last = store.latest()
    if last is None:
        last = store.commit(maintain.INITIAL_BATCH, initial)
    dim = store.read(last)
    versions = keyed_versions(dim, changes, PRODUCT_VERSIONS, by_date_first=True)
    days = [r[0] for r in versions.select("rowstartdate").distinct().orderBy("rowstartdate").collect()]
    if not days:
        return dim
    key = PRODUCT_VERSIONS.natural_key
    changing = versions.select(key).distinct()
    unchanged = store.share(dim.join(changing, key, "left_anti").select(*PRODUCT_VERSIONS.columns))
    rows = dim.join(changing, key, "left_semi")
    for day in days:
        todays = versions.where(F.col("rowstartdate") == F.lit(day))
        number = max(day.toordinal(), last.batch_id + 1)
        last = store.commit(number, merge_versions(rows, todays, PRODUCT_VERSIONS), unchanged)
        rows = store.read_own(last)
    return store.read(last)


def stream_product_changes(
    spark: SparkSession,
    folder: str,
    store: SnapshotStore,
    initial: DataFrame,
    checkpoint: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume every product change file in ``folder`` and return the resulting dimension."""
    changes = maintain.change_stream(spark, folder, SOURCES["product_changes"], file_glob, files_per_batch)
    query = maintain.start(changes, store, initial, apply_product_changes, checkpoint)
    query.awaitTermination()
    return store.current()


def stream_customer_moves(
    spark: SparkSession,
    folder: str,
    store: SnapshotStore,
    initial: DataFrame,
    checkpoint: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume every customer move file in ``folder``; snapshots keep each customer's winning move."""
    changes = maintain.change_stream(spark, folder, SOURCES["customer_moves"], file_glob, files_per_batch)
    query = maintain.start(
        changes, store, initial, lambda dim, batch: apply_customer_moves(dim, batch, keep_state=True), checkpoint
    )
    query.awaitTermination()
    return store.current().drop(*CUSTOMER_CITY.state)


def rejected_changes(product_changes: DataFrame, customer_moves: DataFrame, dim_customer: DataFrame) -> dict[str, DataFrame]:
    """Change rows that maintenance ignores: replays of both feeds and moves of unknown customers."""
    known = dim_customer.select("customer_id")
    return {
        "product_changes/replay": replays(product_changes, PRODUCT_CHANGE_IDENTITY),
        "customer_moves/replay": replays(customer_moves, CUSTOMER_MOVE_IDENTITY),
        "customer_moves/unknown_key": customer_moves.join(known, "customer_id", "left_anti"),
    }


def rejects_report(rejected: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for label, rows in rejected.items():
        table, reason = label.split("/")
        frames.append(
            rows.groupBy("change_id")
            .agg(F.count(F.lit(1)).alias("rejected_rows"))
            .select(F.lit(table).alias("table_name"), "change_id", F.lit(reason).alias("reason"), "rejected_rows")
        )
    return union_all(frames)


def default_day(day: dt.date | str | None) -> dt.date:
    if day is None:
        return dt.date.today()
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
