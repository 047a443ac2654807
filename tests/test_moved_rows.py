"""Large tables move once: how many bytes a join, a count or a comparison sends between tasks."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql import functions as F

from starmart.plans import jobs
from starmart.plans.exports import export_staging, round_trip_equal
from starmart.plans.reports import delivered_rows
from starmart.plans.versioned_facts import fact_order_versions
from starmart.plans.warehouse import WAREHOUSE_SOURCES, Warehouse
from starmart.sources.schemas import SOURCES


@pytest.fixture
def warehouse(spark):
    """A warehouse without rows whose joins are planned as for large tables."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield Warehouse({name: spark.createDataFrame([], SOURCES[name]) for name in WAREHOUSE_SOURCES}, "2024-01-01")
    for name, value in before.items():
        spark.conf.set(name, value)


def whole_rows_moved(fact, capsys):
    """How often the plan of ``fact`` moves whole order rows."""
    fact.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved
    return sum("seller_id#" in columns and "shipping_limit_date#" in columns for columns in moved)


def test_whole_order_rows_move_once_besides_the_places(warehouse, capsys):
    assert whole_rows_moved(warehouse.fact_order, capsys) <= 3


def test_product_versions_do_not_move_whole_order_rows_again(warehouse, capsys):
    assert whole_rows_moved(fact_order_versions(warehouse, warehouse.dim_products), capsys) <= 3


def test_an_order_has_each_payment_once_before_its_attributes_are_looked_up(warehouse, capsys):
    delivered_rows(warehouse).explain("formatted")
    assert re.search(r"Keys .*\btime_id#", capsys.readouterr().out)


def test_won_lead_sales_store_no_whole_fact(spark, data_dir, monkeypatch):
    monkeypatch.setattr(jobs.sales, "won_lead_sales", lambda w: w)
    assert not jobs.won_lead_sales(spark, f"{data_dir}/sf0.001").keep_facts


def test_an_exported_table_is_computed_once(spark, tmp_path):
    new_id = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()
    table = spark.range(5).select("id", new_id().alias("load_id"))
    assert export_staging(spark, {"ids": table}, str(tmp_path / "out")).first().round_trip_equal


@pytest.mark.parametrize(
    "loaded, equal",
    [
        ([("b", None), ("a", 1.5), ("a", 1.5)], True),
        ([("b", None), ("a", 1.5)], False),
        ([("b", None), ("b", None), ("a", 1.5)], False),
        ([(None, None), ("a", 1.5), ("a", 1.5)], False),
        ([("b", 0.1), ("a", 1.5), ("a", 1.5)], False),
    ],
)
def test_a_round_trip_keeps_every_row_as_often(spark, loaded, equal):
    written = spark.createDataFrame([("a", 1.5), ("a", 1.5), ("b", None)], "name string, price double")
    assert round_trip_equal(written, spark.createDataFrame(loaded, "name string, price double")) is equal
