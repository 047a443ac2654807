"""Readers and writers: Parquet tables, headered CSV folders and JDBC tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.schemas import SOURCES

# CSV options chosen so that a round trip keeps every value: spaces are not trimmed, a NULL is
# an empty field while an empty string is a quoted "", quotes are doubled, timestamps keep
# microseconds, and values may span lines.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# The reader would turn a quoted "" into NULL as well; it reads it as this marker instead, and
# the loader maps the marker back to the empty string.
_EMPTY_MARK = "\u0000empty\u0000"


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one raw source table with its declared schema; a missing or renamed column is an error."""
    declared = schema or SOURCES[name]
    missing = set(declared.names) - set(stored_source(spark, root, name).columns)
    if missing:
        raise ValueError(f"{source_path(root, name)} lacks the columns {sorted(missing)}")
    return spark.read.schema(declared).parquet(source_path(root, name))


def stored_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw source table with the columns and types its files have."""
    return spark.read.parquet(source_path(root, name))


def read_sources(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_source(spark, root, name) for name in names}


def write_table(df: DataFrame, path: str) -> None:
    """Store a table as Parquet in a new folder; fails rather than replace existing data."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder that ``load_csv`` reads back without loss."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load CSV by position into a declared schema; a malformed line fails the whole load.

    The header line is skipped, not matched against the schema's names. A line with more or
    fewer fields than the schema, or a value that does not parse as its type, raises as soon
    as the rows are read (``FAILFAST``), so nothing downstream is written. Empty fields are
    NULL; a quoted "" is the empty string.
    """
    raw = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .option("multiLine", "true")
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV and infer each column's type from its text."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .csv(path)
    )


def write_jdbc(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None) -> None:
    """Replace a relational table with the rows of ``df``; connection options come from the caller."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .options(**(options or {}))
        .mode("overwrite")
        .save()
    )


def read_jdbc(spark: SparkSession, url: str, table: str, options: Mapping[str, str] | None = None) -> DataFrame:
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(options or {})).load()
