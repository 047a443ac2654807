"""Merges in the style of a data-frame library: one copy of the key, optional origin marker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    indicator: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join on same-named columns, keeping one copy of each key column.

    ``how`` is inner, left, right or outer. With ``null_safe`` NULL keys match each other.
    ``indicator`` names a column telling where each row came from: 'both', 'left_only' or
    'right_only'.
    """
    l = left.withColumn("_mg_left", F.lit(True))
    r = right.withColumn("_mg_right", F.lit(True))
    r_renamed = r.select(*[F.col(c).alias(f"_mg_r_{c}") if c in on else F.col(c) for c in r.columns])
    parts = [
        l[c].eqNullSafe(r_renamed[f"_mg_r_{c}"]) if null_safe else l[c] == r_renamed[f"_mg_r_{c}"] for c in on
    ]
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    spark_how = {"inner": "inner", "left": "left", "right": "right", "outer": "full"}[how]
    joined = l.join(r_renamed, cond, spark_how)
    keys = [F.coalesce(l[c], r_renamed[f"_mg_r_{c}"]).alias(c) for c in on]
    rest_left = [l[c] for c in left.columns if c not in on]
    rest_right = [r_renamed[c] for c in right.columns if c not in on]
    out = joined.select(*keys, *rest_left, *rest_right, "_mg_left", "_mg_right")
    if indicator:
        out = out.withColumn(
            indicator,
            F.when(F.col("_mg_left") & F.col("_mg_right"), "both")
            .when(F.col("_mg_left"), "left_only")
            .otherwise("right_only"),
        )
    return out.drop("_mg_left", "_mg_right")


def match_counts(left: DataFrame, right: DataFrame, on: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Rows a full outer merge would produce, by origin, without building the merge.

    Each side is reduced to a row count per key (partial aggregation keeps hot keys on the map
    side); the full outer join then moves only distinct keys. 'both' is the number of matched
    row pairs, the sum over keys of left count times right count.
    """
    lk = left.groupBy(*[F.col(c).alias(f"_l{i}") for i, c in enumerate(on)]).agg(F.count(F.lit(1)).alias("_ln"))
    rk = right.groupBy(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(on)]).agg(F.count(F.lit(1)).alias("_rn"))
    parts = []
    for i, _ in enumerate(on):
        a, b = lk[f"_l{i}"], rk[f"_r{i}"]
        parts.append(a.eqNullSafe(b) if null_safe else a == b)
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    joined = lk.join(rk, cond, "full")
    return joined.agg(
        F.coalesce(F.sum(F.col("_ln") * F.col("_rn")), F.lit(0)).cast("long").alias("both"),
        F.coalesce(F.sum(F.when(F.col("_rn").isNull(), F.col("_ln"))), F.lit(0)).cast("long").alias("left_only"),
        F.coalesce(F.sum(F.when(F.col("_ln").isNull(), F.col("_rn"))), F.lit(0)).cast("long").alias("right_only"),
    )
