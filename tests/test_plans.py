"""Physical plans stay in the JVM, avoid Cartesian products and push filters into the scans."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from starmart.plans import jobs, reports
from starmart.plans.warehouse import Warehouse

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "build",
    [
        lambda s, r: jobs.customer_order_value_from_sources(s, r),
        lambda s, r: jobs.top_cities_from_sources(s, r),
        lambda s, r: reports.delivered_payments(Warehouse.from_path(s, r, dt.date(2024, 1, 1))),
        lambda s, r: Warehouse.from_path(s, r, dt.date(2024, 1, 1)).fact_order,
        lambda s, r: Warehouse.from_path(s, r, dt.date(2024, 1, 1)).fact_marketing_literal,
        lambda s, r: jobs.merge_match_counts(s, r),
        lambda s, r: jobs.source_orphan_audit(s, r),
    ],
)
def test_no_python_or_cartesian_operators(spark, root, build):
    text = plan_text(build(spark, root))
    assert not [op for op in FORBIDDEN if op in text]


def test_status_filter_reaches_the_parquet_scan(spark, root):
    df = jobs.top_cities_from_sources(spark, root)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in text


def test_scans_read_only_needed_columns(spark, root):
    text = plan_text(jobs.customer_order_value_from_sources(spark, root))
    assert "ReadSchema: struct<order_id:string,product_id:string,seller_id:string>" in text
