"""CSV hand-off of the staging tables, verified by reading every folder back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.files import load_csv, write_csv
from starmart.sources.storage import materialise, new_location


def _digests(df: DataFrame) -> DataFrame:
    """The SHA-256 of each row's values as text; a NULL differs from every text."""
    values = F.to_json(F.array(*[F.col(c).cast("string") for c in df.columns]))
    return df.select(F.unhex(F.sha2(values, 256)).alias("row"))


def round_trip_equal(original: DataFrame, loaded: DataFrame) -> bool:
    """True when both hold the same multiset of rows (NULL equal to NULL).

    Only digests move, once for both tables: written rows count up and loaded ones down.
    """
    rows = _digests(original).withColumn("n", F.lit(1)).unionByName(_digests(loaded).withColumn("n", F.lit(-1)))
    return rows.groupBy("row").agg(F.sum("n").alias("n")).where("n <> 0").isEmpty()


def export_staging(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str | None = None) -> DataFrame:
    """Write each table as a headered CSV folder under a new ``out_dir``; report rows and round trip.

    The folders are written next to nothing the job reads, and each one is read back with the
    table's own schema, by position, to prove the export loses nothing. A table is computed once and
    kept, since it is read both to write it and to compare it.
    """
    out = out_dir or new_location(spark, "staging_csv")
    rows = []
    for name, df in tables.items():
        path, df = f"{out}/{name}", materialise(df)
        write_csv(df, path)
        loaded = load_csv(spark, path, df.schema)
        rows.append((name, loaded.count(), round_trip_equal(df, loaded)))
    return spark.createDataFrame(rows, "table_name string, row_count long, round_trip_equal boolean")
