"""Exact sums and means of money columns.

Money is stored as doubles with cents. Adding doubles gives results that depend on the order
in which rows arrive, which differs between runs and partitionings. Summing the values as
decimals of cents is exact and order independent; only the final result is turned back into a
double, and a mean is that exact sum divided by the count of non-NULL values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def exact_sum(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(CENTS)).cast("double")


def exact_mean(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(CENTS)).cast("double") / F.count(c).cast("double")


def exact_sum_sql(expr: str) -> str:
    """The same sum written as SQL, for reference queries."""
    return f"CAST(SUM(CAST({expr} AS DECIMAL(18,2))) AS DOUBLE)"


def exact_mean_sql(expr: str) -> str:
    return f"(CAST(SUM(CAST({expr} AS DECIMAL(18,2))) AS DOUBLE) / CAST(COUNT({expr}) AS DOUBLE))"
