"""Reports over the tables of an earlier build."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_rows, duck
from starmart.plans import jobs, reports
from starmart.plans.reference_sales_sql import DASHBOARD_SALES_CUBE
from starmart.plans.warehouse import StoredWarehouse


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("warehouse") / "built")
    jobs.build_warehouse(spark, root, "2024-01-01", out).collect()
    return root, out


def test_reports_on_stored_tables_equal_those_from_the_sources(spark, built):
    root, out = built
    stored = StoredWarehouse(spark, out)
    value = reports.customer_order_value(reports.delivered_payments(stored))
    assert_same_rows(value.collect(), jobs.customer_order_value_from_sources(spark, root).collect())
    cities = reports.top_cities_by_revenue(stored)
    assert_same_rows(cities.collect(), jobs.top_cities_from_sources(spark, root).collect())


def test_sales_cube_of_stored_tables_equals_its_reference(spark, built):
    root, out = built
    assert_same_rows(jobs.dashboard_sales_cube(spark, out).collect(), duck(root).execute(DASHBOARD_SALES_CUBE).fetchall())


def test_stored_staging_is_pruned_and_small_dimensions_are_broadcast(spark, built):
    stored = StoredWarehouse(spark, built[1])
    joined = stored.fact_order.join(stored.dim_customer_location, "customer_location_id").select("order_id", "customer_city")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<order_id:string,customer_location_id:bigint>" in plan or (
        "ReadSchema: struct<customer_location_id:bigint,order_id:string>" in plan
    )


def test_unfinished_build_is_refused(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "half" / "dim_order"))
    with pytest.raises(ValueError, match="no finished warehouse"):
        jobs.dashboard_sales_cube(spark, str(tmp_path / "half"))
