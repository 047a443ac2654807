"""Hand-built cases for semantics the shared tables cannot pin down: NULLs, ties, grain, history.

All ids, names and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns
from starmart.operators.keys import assign_keys
from starmart.operators.merge import match_counts, merge
from starmart.operators.quality import IntegrityError, enforce, key_violations, rule_violations
from starmart.operators.scd import apply_scd2, apply_scd3, replace_version
from starmart.plans import history, reports
from starmart.plans.warehouse import PRODUCT_VERSIONS, Warehouse
from starmart.sources import files
from starmart.sources.schemas import ORDER_STAGING, SOURCES

TS = dt.datetime
D = dt.date


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SOURCES[name])


def small_sources(spark, **tables):
    empty = {name: [] for name in SOURCES}
    empty.update(tables)
    return {name: frame(spark, name, rows) for name, rows in empty.items()}


def one_order(status="delivered", payments=((1.0, "credit_card", 1.0, 10.0),), lines=1, delivered=TS(2022, 1, 5)):
    """One order of customer c1, with `lines` items of product p1 sold by s1."""
    orders = [("o1", "c1", status, TS(2022, 1, 1, 10), TS(2022, 1, 1, 11), TS(2022, 1, 2), delivered, TS(2022, 1, 10))]
    items = [("o1", float(i + 1), "p1", "s1", TS(2022, 1, 3), 50.0, 5.0) for i in range(lines)]
    pays = [("o1", *p) for p in payments]
    return dict(
        shop_orders=orders,
        order_lines=items,
        order_payments=pays,
        buyers=[("c1", "u1", "01037", "sao paulo", "SP")],
        merchants=[("s1", "12345", "curitiba", "PR")],
        catalog_products=[("p1", "perfumaria", 30.0, 200.0, 1.0, 500.0, 20.0, 10.0, 15.0)],
        category_names=[("perfumaria", "perfumery")],
    )


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(TS(2017, 10, 1, 10),)], "ts timestamp_ntz")
    row = df.select(*calendar_columns("ts", "p").values()).first()
    assert tuple(row) == (2017, 4, 10, "Oct", 1, 0, "Sun")


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_keys_follow_natural_order_whatever_the_partitioning(spark, parts):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("c",), ("aa",)], "k string")
    keyed = assign_keys(df, ["k"], "id", num_partitions=parts)
    assert [tuple(r) for r in keyed.orderBy("id").collect()] == [(1, "a"), (2, "aa"), (3, "b"), (4, "c"), (5, None)]


def test_keys_continue_after_start(spark):
    df = spark.createDataFrame([("x",), ("y",)], "k string")
    assert sorted(r.id for r in assign_keys(df, ["k"], "id", start=40).collect()) == [41, 42]


def test_grain_of_one_order_with_equal_payments(spark):
    pays = ((1.0, "voucher", 1.0, 10.0), (2.0, "voucher", 1.0, 10.0), (3.0, "credit_card", 1.0, 30.0))
    w = Warehouse(small_sources(spark, **one_order(payments=pays, lines=2)), D(2024, 1, 1))
    assert w.fact_order.where(F.col("order_id").isNotNull()).count() == 6
    cov = reports.customer_order_value(reports.delivered_payments(w)).collect()
    assert [(r.total_orders_by_customers, r.total_payment_by_customers) for r in cov] == [(2, 20.0)]
    top = reports.top_cities_by_revenue(w).collect()
    assert [(r.total_orders, r.total_customers_payment) for r in top] == [(1, 40.0)]


def test_status_spelling_and_missing_delivery_date_are_not_delivered(spark):
    for status, delivered in (("Delivered", TS(2022, 1, 5)), ("delivered ", TS(2022, 1, 5)), ("delivered", None)):
        w = Warehouse(small_sources(spark, **one_order(status=status, delivered=delivered)), D(2024, 1, 1))
        assert reports.delivered_payments(w).count() == 0


def test_shared_purchase_instant_multiplies_only_the_literal_fact(spark):
    tables = one_order()
    second = ("o2", "c2", "delivered", TS(2022, 1, 1, 10), None, None, TS(2022, 2, 1), TS(2022, 1, 10))
    tables["shop_orders"] = tables["shop_orders"] + [second]
    tables["order_lines"] = tables["order_lines"] + [("o2", 1.0, "p1", "s1", TS(2022, 1, 3), 50.0, 5.0)]
    tables["order_payments"] = tables["order_payments"] + [("o2", 1.0, "boleto", 1.0, 70.0)]
    tables["buyers"] = tables["buyers"] + [("c2", "u2", "02000", "rio", "RJ")]
    w = Warehouse(small_sources(spark, **tables), D(2024, 1, 1))
    assert w.fact_order.where(F.col("order_id").isNotNull()).count() == 2
    assert w.fact_order_literal.where(F.col("order_id").isNotNull()).count() == 4


def test_null_category_matches_and_null_payment_type_drops_the_fact_row(spark):
    tables = one_order(payments=((1.0, None, 1.0, 10.0),))
    tables["catalog_products"] = [("p1", None, 30.0, 200.0, 1.0, 500.0, 20.0, 10.0, 15.0)]
    tables["category_names"] = [(None, "unknown")]
    w = Warehouse(small_sources(spark, **tables), D(2024, 1, 1))
    assert w.product_staging.count() == 1
    assert w.dim_payments.count() == 1
    fact = w.fact_order.collect()
    assert len(fact) == 1 and fact[0].order_id is None


def test_unsold_product_gets_one_fact_row(spark):
    tables = one_order()
    tables["catalog_products"] = tables["catalog_products"] + [("p2", "perfumaria", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0)]
    w = Warehouse(small_sources(spark, **tables), D(2024, 1, 1))
    unsold = w.fact_order.where(F.col("order_id").isNull()).collect()
    assert len(unsold) == 1 and unsold[0].product_weight_g == 4.0


def test_won_leads_repeat_per_seller_row_only_in_the_literal_fact(spark):
    tables = one_order(lines=3)
    tables["mql_leads"] = [(m, TS(2022, 1, 1), "lp1", "organic") for m in ("m1", "m2", "m3")]
    tables["closed_deals"] = [
        ("m2", "s9", "sdr1", "sr1", TS(2022, 2, 1), "a", "b", "c", None, None, None, "d", None, 0.0),
        ("m3", "s1", "sdr1", "sr2", TS(2022, 2, 1), "a", "b", "c", None, None, None, "d", None, 0.0),
    ]
    w = Warehouse(small_sources(spark, **tables), D(2024, 1, 1))
    assert w.mql_staging.count() == 3
    assert {(r.sdr_id, r.sr_id) for r in w.dim_deals.collect()} == {(None, None), ("sdr1", "sr1"), ("sdr1", "sr2")}
    assert w.fact_marketing.count() == 1
    assert w.fact_marketing_literal.count() == 3
    assert w.temp_mql.count() == 3


def test_integrity_checks_find_planted_faults(spark):
    df = spark.createDataFrame([("o1", "delivered"), ("o1", "shipped"), (None, "x")], "order_id string, order_status string")
    found = {(r.rule, r.violating_rows) for r in key_violations(df, "dim_order", ["order_id"]).collect()}
    assert found == {("null_key", 1), ("duplicate_key", 1)}
    long_city = spark.createDataFrame([("a" * 101,), ("ok",), (None,)], "customer_city string")
    rules = rule_violations(long_city, "order_staging", {"customer_city": 100}, ["customer_city"]).collect()
    assert {(r.rule, r.violating_rows) for r in rules} == {("too_long", 1), ("null", 1)}
    with pytest.raises(IntegrityError):
        enforce([key_violations(df, "dim_order", ["order_id"])])


def test_merge_indicator_and_counts(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, l string")
    right = spark.createDataFrame([(1, "x"), (3, "y"), (None, "m")], "k int, r string")
    out = merge(left, right, ["k"], "outer", indicator="origin", null_safe=True)
    assert sorted((r.k if r.k is not None else -1, r.origin) for r in out.collect()) == [
        (-1, "both"),
        (1, "both"),
        (2, "left_only"),
        (3, "right_only"),
    ]
    counts = match_counts(left, right, ["k"], null_safe=False).first()
    assert (counts.both, counts.left_only, counts.right_only) == (1, 2, 2)


# ---------------------------------------------------------------- history


def product_dim(spark):
    w = Warehouse(small_sources(spark, **one_order()), D(2024, 1, 1))
    return w.dim_products


def change(pid, day, seq, desc, cid):
    return (cid, pid, "perfumaria", 30.0, desc, 1.0, 500.0, 20.0, 10.0, 15.0, "perfumery", day, seq, TS(2024, 6, 30))


def test_scd2_orders_by_date_keeps_one_current_and_ignores_replays(spark):
    dim = product_dim(spark)
    feed = frame(
        spark,
        "product_changes",
        [
            change("p1", D(2024, 3, 1), 1, 300.0, 5),
            change("p1", D(2024, 2, 1), 1, 250.0, 3),  # arrives late, dated earlier
            change("p1", D(2024, 2, 1), 2, 260.0, 4),  # second change on the same day
            change("p1", D(2024, 2, 1), 2, 260.0, 4),  # redelivered copy
            change("p9", D(2024, 2, 1), 1, 10.0, 6),  # unknown product starts a history
        ],
    )
    out = apply_scd2(dim, feed, PRODUCT_VERSIONS)
    p1 = [(r.rowstartdate, r.change_seq, r.rowenddate, r.current_flag) for r in out.where("product_id = 'p1'").orderBy("rowstartdate", "change_seq").collect()]
    assert p1 == [
        (D(2024, 1, 1), 0, D(2024, 2, 1), "N"),
        (D(2024, 2, 1), 1, D(2024, 2, 1), "N"),
        (D(2024, 2, 1), 2, D(2024, 3, 1), "N"),
        (D(2024, 3, 1), 1, D(9999, 12, 31), "Y"),
    ]
    assert out.where("product_id = 'p9' AND current_flag = 'Y'").count() == 1
    assert out.select("product_unique_id").distinct().count() == out.count()
    again = apply_scd2(out, feed, PRODUCT_VERSIONS)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_scd2_replace_version_closes_the_current_row(spark):
    dim = product_dim(spark)
    values = {a: v for a, v in zip(PRODUCT_VERSIONS.attributes, ("cool_stuff", 36.0, 1450.0, 1.0, 700.0, 32.0, 32.0, 16.0, "cool_stuff"))}
    out = replace_version(dim, PRODUCT_VERSIONS, "p1", values, "2024-02-01")
    rows = {r.current_flag: r for r in out.collect()}
    assert rows["N"].rowenddate == D(2024, 2, 1)
    assert rows["Y"].rowstartdate == D(2024, 2, 1) and rows["Y"].product_unique_id > rows["N"].product_unique_id


def test_scd2_daily_batches_match_one_pass(spark, tmp_path):
    from starmart.streaming.snapshots import SnapshotStore

    dim = product_dim(spark)
    feed = frame(
        spark,
        "product_changes",
        [change("p1", D(2024, 3, 1), 1, 300.0, 5), change("p1", D(2024, 2, 1), 1, 250.0, 3), change("p2", D(2024, 2, 1), 1, 1.0, 7)],
    )
    store = SnapshotStore(spark, str(tmp_path / "daily"))
    batched = history.apply_in_daily_batches(store, dim, feed)
    once = apply_scd2(dim, feed, PRODUCT_VERSIONS)
    drop_key = [c for c in once.columns if c != "product_unique_id"]
    assert sorted(map(tuple, batched.select(drop_key).collect())) == sorted(map(tuple, once.select(drop_key).collect()))
    rerun = history.apply_in_daily_batches(store, dim, feed)
    assert sorted(map(tuple, rerun.collect())) == sorted(map(tuple, batched.collect()))


def test_scd3_keeps_original_city_and_latest_move(spark):
    dim = spark.createDataFrame(
        [("c1", "u1", "01037", "A", "SP", "Unknown", "Unknown"), ("c2", "u2", "02000", "B", "RJ", "Unknown", "Unknown")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
        "customer_state string, previous_city string, present_city string",
    )
    moves = frame(
        spark,
        "customer_moves",
        [
            (1, "c1", "san paulo", D(2024, 1, 5), 1, TS(2024, 1, 5)),
            (2, "c1", "B", D(2024, 2, 5), 1, TS(2024, 2, 5)),
            (3, "zz", "nowhere", D(2024, 2, 5), 1, TS(2024, 2, 5)),
        ],
    )
    first = apply_scd3(dim, moves.where("change_id = 1"), history.CUSTOMER_CITY, keep_state=True)
    second = apply_scd3(first, moves, history.CUSTOMER_CITY, keep_state=True)
    late = apply_scd3(second, moves.where("change_id = 1"), history.CUSTOMER_CITY)
    rows = {r.customer_id: (r.customer_city, r.previous_city, r.present_city) for r in late.collect()}
    assert rows == {"c1": ("A", "A", "B"), "c2": ("B", "Unknown", "Unknown")}


def test_rejects_count_replays_and_unknown_customers(spark):
    products = frame(spark, "product_changes", [change("p1", D(2024, 2, 1), 1, 1.0, 9), change("p1", D(2024, 2, 1), 1, 1.0, 9), change("p1", D(2024, 2, 1), 1, 1.0, 8)])
    moves = frame(spark, "customer_moves", [(1, "zz", "x", D(2024, 1, 5), 1, TS(2024, 1, 5))] * 2)
    dim = spark.createDataFrame([("c1",)], "customer_id string")
    report = history.rejects_report(history.rejected_changes(products, moves, dim))
    got = sorted(tuple(r) for r in report.collect())
    assert got == [("customer_moves", 1, "replay", 1), ("customer_moves", 1, "unknown_key", 2), ("product_changes", 8, "replay", 1), ("product_changes", 9, "replay", 1)]


# ---------------------------------------------------------------- files


def test_csv_round_trip_keeps_odd_values(spark, tmp_path):
    row = (
        "o,1", 'c"1', " delivered ", TS(2022, 1, 1, 10, 0, 0, 123456), None, None, None, TS(2022, 1, 10),
        1.0, "p1", "s1", TS(2022, 1, 3), 0.1 + 0.2, 5.0, "u1", "01037", "", "SP", "00012", "line\nbreak", "PR",
        1.0, "credit_card", 0.0, 10.5,
    )
    df = spark.createDataFrame([row], ORDER_STAGING)
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    back = files.load_csv(spark, path, ORDER_STAGING)
    assert back.collect() == df.collect()


def test_csv_load_fails_on_a_malformed_line(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "part.csv").write_text("a,b\nx,1.0\ny,2.0,extra\n")
    with pytest.raises(Exception):
        files.load_csv(spark, str(folder), "a string, b double").collect()
    (folder / "part.csv").write_text("a,b\nx,not_a_number\n")
    with pytest.raises(Exception):
        files.load_csv(spark, str(folder), "a string, b double").collect()
