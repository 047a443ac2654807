"""Profiling and integrity checks as Spark jobs that return small report DataFrames.

Each check reduces its table with a grouped aggregate (partial aggregation collapses even a
hot key on the map side) and returns one row per finding. Reports for many tables are unioned
into one DataFrame, so a whole suite runs as a single action.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import sketches
from starmart.functions.compact import pack_ids


class IntegrityError(RuntimeError):
    """Raised when a check finds violations; nothing has been written at that point."""


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def _missing(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


# ---------------------------------------------------------------- profiling


def shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and columns of each table."""
    return union_all(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            )
            for name, df in tables.items()
        ]
    )


def column_types(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each table's columns with their 1-based position and Spark type name."""
    rows = [
        (name, i + 1, field.name, field.dataType.simpleString())
        for name, df in tables.items()
        for i, field in enumerate(df.schema.fields)
    ]
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


def _per_column(df: DataFrame, table: str, aggregates: Mapping[str, Column], value_name: str) -> DataFrame:
    """One aggregate per column, turned into (table_name, column_name, value) rows."""
    wide = df.agg(*[agg.alias(f"c{i}") for i, agg in enumerate(aggregates.values())])
    pairs = ", ".join(f"'{name}', c{i}" for i, name in enumerate(aggregates))
    return wide.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(aggregates)}, {pairs}) AS (column_name, {value_name})",
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values per column; NaN counts as missing in floating-point columns."""
    frames = [
        _per_column(
            df,
            name,
            {f.name: F.count_if(_missing(f)).cast("long") for f in df.schema.fields},
            "missing_rows",
        )
        for name, df in tables.items()
    ]
    return union_all(frames)


def approx_distinct(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimated distinct non-NULL values per column, one sketch per column in one pass per table."""
    frames = [
        _per_column(
            df,
            name,
            {f.name: sketches.approx_distinct(F.col(f"`{f.name}`")) for f in df.schema.fields},
            "distinct_values",
        )
        for name, df in tables.items()
    ]
    return union_all(frames)


def value_counts(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows per value of one column as text; NULL is a value of its own."""
    return (
        df.groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
    )


# ---------------------------------------------------------------- keys


def key_summary(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """One row: rows with a NULL key column, repeated key values and the surplus rows they hold."""
    counts = pack_ids(df.select(*keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    has_null = _any_null(keys)
    repeated = ~has_null & (F.col("_n") > 1)
    return counts.agg(
        F.coalesce(F.sum(F.when(has_null, F.col("_n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.count_if(repeated).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("_n") - 1)), F.lit(0)).cast("long").alias("surplus_rows"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        "null_key_rows",
        "duplicate_keys",
        "surplus_rows",
    )


def key_violations(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Primary key findings as (table, column, rule, violating_rows) rows; empty when the key holds."""
    summary = key_summary(df, table, keys)
    return union_all(
        [
            summary.select(
                "table_name",
                F.lit(",".join(keys)).alias("column_name"),
                F.lit("null_key").alias("rule"),
                F.col("null_key_rows").alias("violating_rows"),
            ),
            summary.select(
                "table_name",
                F.lit(",".join(keys)).alias("column_name"),
                F.lit("duplicate_key").alias("rule"),
                F.col("surplus_rows").alias("violating_rows"),
            ),
        ]
    ).where(F.col("violating_rows") > 0)


def orphans(
    child: DataFrame,
    child_column: str,
    parent: DataFrame,
    parent_column: str | None = None,
) -> DataFrame:
    """One row: child rows whose non-NULL value is missing from the parent, and distinct such values.

    The child is first reduced to one row per value, so a hot value is counted on the map side
    and the anti join only moves distinct values.
    """
    parent_column = parent_column or child_column

    def values(df: DataFrame, column: str) -> DataFrame:
        return pack_ids(df.where(F.col(column).isNotNull()).select(F.col(column).alias("_id")))

    counts = values(child, child_column).groupBy("_id").agg(F.count(F.lit(1)).alias("_n"))
    missing = counts.join(values(parent, parent_column).distinct(), "_id", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).cast("long").alias("orphan_values"),
    )


def foreign_key_violations(fact: DataFrame, table: str, column: str, dim: DataFrame, dim_column: str | None = None) -> DataFrame:
    found = orphans(fact, column, dim, dim_column)
    return found.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit("orphan").alias("rule"),
        F.col("orphan_rows").alias("violating_rows"),
    ).where(F.col("violating_rows") > 0)


def rule_violations(
    df: DataFrame,
    table: str,
    limits: Mapping[str, int] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Text longer than its limit (in Unicode code points) and NULLs in required columns."""
    checks: dict[tuple[str, str], Column] = {}
    for column, limit in (limits or {}).items():
        checks[(column, "too_long")] = F.count_if(F.char_length(F.col(column)) > limit)
    for column in required:
        checks[(column, "null")] = F.count_if(F.col(column).isNull())
    if not checks:
        raise ValueError("no rule to check")
    wide = df.agg(*[agg.cast("long").alias(f"c{i}") for i, agg in enumerate(checks.values())])
    pairs = ", ".join(f"'{c}', '{r}', c{i}" for i, (c, r) in enumerate(checks))
    return wide.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(checks)}, {pairs}) AS (column_name, rule, violating_rows)",
    ).where(F.col("violating_rows") > 0)


def enforce(findings: Sequence[DataFrame]) -> None:
    """Run all checks as one action and raise if any of them found a violation."""
    found = union_all(findings).collect()
    if found:
        lines = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violating_rows}" for r in found)
        raise IntegrityError(f"integrity check failed: {lines}")
