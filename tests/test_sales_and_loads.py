"""Hand-built cases of sales reports and history loads. All ids and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from starmart.operators.scd import OPEN_END, VersionSpec, apply_extract, apply_scd2
from starmart.plans import history, reports
from starmart.sources.files import write_csv
from starmart.sources.schemas import SOURCES

D, TS = dt.date, dt.datetime


def test_return_cohorts_count_calendar_months(spark):
    rows = [
        ("ann", "o1", TS(2022, 1, 31, 23)), ("ann", "o1", TS(2022, 1, 31, 23)),  # two lines of one order
        ("ann", "o2", TS(2022, 2, 1)), ("ann", "o3", TS(2022, 2, 2)), ("ann", "o4", TS(2023, 1, 1)),
        ("bob", "o5", TS(2022, 1, 1)),
    ]
    staged = spark.createDataFrame(rows, "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz")
    assert sorted(map(tuple, reports.customer_return_cohorts(staged).collect())) == [
        (2022, 1, 0, 2, 2), (2022, 1, 1, 1, 2), (2022, 1, 12, 1, 1)
    ]


def test_reconciliation_sees_one_sided_orders_and_no_rounding(spark):
    def line(order, item, price, freight):
        return (order, item, "p", "s", TS(2022, 1, 1), price, freight)

    lines = [line("even", float(i), 0.1, 0.2) for i in range(10)] + [line("unpaid", 1.0, 5.0, 1.0)] * 2
    payments = [("even", 1.0, "card", 1.0, 3.0), ("unknown", 1.0, "card", 1.0, 7.5), ("unknown", 2.0, "card", 1.0, 7.5)]
    orders = [("unpaid", "c", "canceled", TS(2022, 1, 1), None, None, None, TS(2022, 1, 9))]
    src = {n: spark.createDataFrame(r, SOURCES[n]) for n, r in (("order_lines", lines), ("order_payments", payments), ("shop_orders", orders))}
    assert sorted(map(tuple, reports.order_payment_reconciliation(src).collect())) == [
        ("unknown", None, 0.0, 15.0, 15.0), ("unpaid", "canceled", 6.0, 0.0, -6.0)
    ]


SPEC = VersionSpec(natural_key="id", attributes=("name", "size"), surrogate_key="key")
DIM = "key long, id string, name string, size double, current_flag string, rowstartdate date, rowenddate date, change_seq long"


def test_full_extract_opens_versions_only_where_rows_differ(spark):
    start, day = D(2024, 1, 1), D(2024, 7, 1)
    same, gone, null = (1, "same", None, 1.0), (2, "gone", "x", 1.0), (3, "null", None, None)
    old, spaced = (4, "old", "x", 1.0), (6, "spaced", "x", 1.0)
    dim = [(*r, "Y", start, OPEN_END, 0) for r in (same, gone, null, old, spaced)]
    dim.append((5, "old", "w", 1.0, "N", D(2023, 1, 1), start, 0))
    extract = spark.createDataFrame(
        [("same", None, 1.0), ("null", "now", None), ("old", "x", None), ("new", None, None), ("spaced", "x ", 1.0)], "id string, name string, size double"
    )
    found = apply_extract(spark.createDataFrame(dim, DIM), extract, SPEC, day)
    rows = sorted(map(tuple, found.collect()))
    assert rows[:6] == [
        (*same, "Y", start, OPEN_END, 0), (*gone, "Y", start, OPEN_END, 0), (*null, "N", start, day, 0),
        (*old, "N", start, day, 0), (5, "old", "w", 1.0, "N", D(2023, 1, 1), start, 0), (*spaced, "N", start, day, 0),
    ]
    opened = [("new", None, None), ("null", "now", None), ("old", "x", None), ("spaced", "x ", 1.0)]
    assert rows[6:] == [(7 + n, *r, "Y", day, OPEN_END, 1) for n, r in enumerate(opened)]
    again = apply_extract(found, extract, SPEC, D(2024, 8, 1))
    assert sorted(map(tuple, again.collect())) == rows
    corrected = apply_extract(found, extract.where("id = 'new'").na.fill({"size": 2.0}), SPEC, day).where("id = 'new'")
    assert sorted((r.size, r.change_seq, r.current_flag) for r in corrected.select("size", "change_seq", "current_flag").collect() if r["size"]) == [(2.0, 2, "Y")]


@pytest.mark.parametrize(
    "text, day",
    [("2024-02-01", D(2024, 2, 1)), ("02/01/2024", D(2024, 2, 1)), ("2/1/2024", D(2024, 2, 1)), ("2024-02-30", "quarantined"),
     ("13/01/2024", "quarantined"), ("soon", "quarantined"), ("", "quarantined"), (None, "unchanged"),
     ("9999-12-31", "unchanged"), ("12/31/9999", "unchanged")],
)
def test_change_files_spell_dates_in_two_ways(spark, tmp_path, text, day):
    product = ("p1", 'odd "name", with\na break ', None, 1.5, None, None, None, None, None, "")
    write_csv(spark.createDataFrame([(*product, 7, text, 1)], history.CHANGE_FILE), f"{tmp_path}/file")
    changes = history.load_change_file(spark, f"{tmp_path}/file", f"{tmp_path}/lines").collect()
    if isinstance(day, str):
        assert changes == [] and spark.read.parquet(f"{tmp_path}/lines/status={day}").count() == 1
    else:
        assert [tuple(r) for r in changes] == [(*product, 7, day, 1)]


def test_one_long_history_spreads_over_tasks(spark):
    """Most versions belong to one key; each still ends where the next one starts."""
    days = [D(2020, 1, 1) + dt.timedelta(days=3 * n) for n in range(600)]
    changes = [("busy", f"v{n}", float(n), day, seq, 2 * n + seq) for n, day in enumerate(days) for seq in ((1, 2) if n % 50 == 0 else (1,))]
    feed = spark.createDataFrame(changes, "id string, name string, size double, change_date date, change_seq long, change_id long")
    dim = spark.createDataFrame([(1, "busy", "v", 0.0, "Y", D(2019, 1, 1), OPEN_END, 0), (2, "calm", "v", 0.0, "Y", D(2019, 1, 1), OPEN_END, 0)], DIM)
    result = apply_scd2(dim, feed, SPEC)
    rows = sorted(result.where("id = 'busy'").collect(), key=lambda r: (r.rowstartdate, r.change_seq))
    starts = [r.rowstartdate for r in rows]
    assert len(rows) == len(changes) + 1 and [r.rowenddate for r in rows] == [*starts[1:], OPEN_END]
    assert "".join(r.current_flag for r in rows) == "N" * len(changes) + "Y"
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" in plan and "_month" in plan
