"""Helpers to compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

SOURCE_TABLES = (
    "shop_orders",
    "order_lines",
    "order_payments",
    "buyers",
    "merchants",
    "catalog_products",
    "category_names",
    "mql_leads",
    "closed_deals",
    "order_reviews",
    "product_changes",
    "customer_moves",
)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, sql_rows) -> None:
    got, want = normalised(spark_rows), normalised(sql_rows)
    if got != want:
        only_got = sorted(set(got) - set(want), key=_key)[:5]
        only_want = sorted(set(want) - set(got), key=_key)[:5]
        raise AssertionError(
            f"{len(got)} Spark rows vs {len(want)} reference rows; only Spark: {only_got}; only reference: {only_want}"
        )
