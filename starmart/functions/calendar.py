"""Calendar attributes of a timestamp, as the time dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(ts: Column) -> Column:
    """Weekday number with Sunday = 0 .. Saturday = 6 (Spark's ``dayofweek`` starts at Sunday = 1)."""
    return (F.dayofweek(ts) - 1).cast("int")


def month_name(ts: Column) -> Column:
    """Three-letter English month name, 'Jan' .. 'Dec'."""
    return F.date_format(ts, "MMM")


def day_name(ts: Column) -> Column:
    """Three-letter English day name, 'Sun' .. 'Sat'."""
    return F.date_format(ts, "EEE")


CALENDAR_PARTS = ("year", "quarter", "month", "month_name", "day", "dow", "day_name")


def calendar_names(prefix: str) -> list[str]:
    return [f"{prefix}_{part}" for part in CALENDAR_PARTS]


def calendar_columns(ts: str, prefix: str) -> dict[str, Column]:
    """Year, quarter, month, month name, day, weekday and day name of ``ts``, in that order."""
    c = F.col(ts)
    return {
        f"{prefix}_year": F.year(c).cast("int"),
        f"{prefix}_quarter": F.quarter(c).cast("int"),
        f"{prefix}_month": F.month(c).cast("int"),
        f"{prefix}_month_name": month_name(c),
        f"{prefix}_day": F.dayofmonth(c).cast("int"),
        f"{prefix}_dow": day_of_week(c),
        f"{prefix}_day_name": day_name(c),
    }
