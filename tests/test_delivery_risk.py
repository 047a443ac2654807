"""How well the late delivery model does, and what it may look at. Hand-built orders are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans.delivery_risk import SOURCES, arrived_late, late_delivery_risk
from starmart.sources.files import read_sources
from starmart.sources.schemas import SOURCES as SCHEMAS

DAY = dt.date(2023, 7, 1)
START = dt.datetime(2023, 7, 1)


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return read_sources(spark, f"{data_dir}/sf0.01", SOURCES)


@pytest.fixture(scope="module")
def risks(src):
    return {r.order_id: r.late_risk for r in late_delivery_risk(src, DAY).collect()}


def test_risks_beat_the_overall_late_share(src, risks):
    delivered = src["shop_orders"].where("order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL")
    past = delivered.where((F.col("order_purchase_timestamp") < START) & (F.col("order_delivered_customer_date") < START))
    share = past.agg(F.avg(arrived_late())).first()[0]
    outcomes = delivered.where(F.col("order_purchase_timestamp") >= START).select("order_id", arrived_late()).collect()
    assert len(outcomes) >= 1000
    assert sum((risks[i] - late) ** 2 for i, late in outcomes) < 0.8 * sum((share - late) ** 2 for _, late in outcomes)


def test_every_new_order_has_one_risk_that_later_events_leave_alone(src, risks):
    orders = src["shop_orders"]
    new = F.col("order_purchase_timestamp") >= START
    assert sorted(risks) == sorted(r[0] for r in orders.where(new).select("order_id").collect())
    assert all(0 <= r <= 1 for r in risks.values())
    later = {c: F.when(~new, F.col(c)) for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")}
    blank = orders.withColumns(later | {"order_status": F.when(new, "created").otherwise(F.col("order_status"))})
    again = {r.order_id: r.late_risk for r in late_delivery_risk(src | {"shop_orders": blank}, DAY).collect()}
    assert again == pytest.approx(risks, abs=1e-9)


def _order(name: str, bought: dt.datetime, days: int | None, status: str = "delivered") -> tuple:
    came = None if days is None else bought + dt.timedelta(days=days)
    return name, f"c-{name}", status, bought, None, None, came, bought + dt.timedelta(days=10)


@pytest.mark.parametrize(
    ("past", "risk"),
    [
        ([], None),
        ([("shipped", 12), ("Delivered", 12), ("delivered", None), ("delivered", 90)], None),
        ([("delivered", 3), ("delivered", 10)], 0.0),
        ([("delivered", 11)], 1.0),
    ],
    ids=["no orders", "none delivered in time to learn from", "none late", "all late"],
)
def test_little_or_one_sided_history(spark, past, risk):
    rows = [_order(f"p{i}", dt.datetime(2023, 6, 1), days, status) for i, (status, days) in enumerate(past)]
    rows.append(_order("new", dt.datetime(2023, 7, 1), None, "created"))
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in SOURCES}
    orders = spark.createDataFrame(rows, SCHEMAS["shop_orders"])
    assert [tuple(r) for r in late_delivery_risk(empty | {"shop_orders": orders}, DAY).collect()] == [("new", risk)]
