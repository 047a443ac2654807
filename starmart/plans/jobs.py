"""Runnable jobs: each reads the raw source tables under ``root`` and returns a DataFrame.

Every job is a function ``(spark, root, ...)``. Jobs that build a warehouse table check it and
write it to a new folder under the session's shared work area before returning the stored rows;
report jobs return their result lazily. Parameters such as the load date default to today, as a
scheduled load would use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.operators.dimensions import append_members, keyed_dimension
from starmart.operators.keys import max_key
from starmart.operators.scd import apply_extract, replace_version, version_as_of, versions_of
from starmart.plans import audits, baskets, delivery_risk, history, increments, reports, sales, staging, versioned_facts, wording
from starmart.plans.exports import export_staging
from starmart.plans.warehouse import (
    FOREIGN_KEYS,
    NATURAL_KEYS,
    PRODUCT_VERSIONS,
    WAREHOUSE_SOURCES,
    StoredWarehouse,
    Warehouse,
    build_warehouse as build_all,
    store,
)
from starmart.sources import files
from starmart.sources.schemas import CUSTOMER_PLACE, HISTORY_COLUMNS, ORDER_STAGING, PRODUCT_STAGING_COLUMNS
from starmart.sources.storage import materialise, new_location
from starmart.streaming.snapshots import SnapshotStore

Day = dt.date | str | None


def _wh(spark: SparkSession, root: str, as_of: Day = None, keep_facts: bool = False) -> Warehouse:
    return Warehouse.from_path(spark, root, as_of, keep_facts)


def _order_rows(spark: SparkSession, root: str) -> DataFrame:
    """Order staging as a plan, for reports that read it once: nothing is stored, unused columns are never read."""
    return staging.stage_orders(files.read_sources(spark, root, staging.ORDER_SOURCES))


def _fk_checks(w: Warehouse, fact: str) -> list[DataFrame]:
    return [
        quality.foreign_key_violations(w.table(f), f, c, w.table(d), dc) for f, c, d, dc in FOREIGN_KEYS if f == fact
    ]


def _build(spark: SparkSession, w: Warehouse, name: str) -> DataFrame:
    checks = []
    if name in NATURAL_KEYS:
        checks.append(quality.key_violations(w.table(name), name, [NATURAL_KEYS[name]]))
    if name == "dim_products":
        checks.append(quality.rule_violations(w.dim_products, name, required=HISTORY_COLUMNS[:3]))
    if name.startswith("fact_") and not name.endswith("_literal"):
        checks.extend(_fk_checks(w, name))
    return store(spark, w.table(name), name, checks)


# ---------------------------------------------------------------- staging


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    src = files.read_sources(spark, root, staging.ORDER_SOURCES)
    return store(spark, staging.stage_orders(src), "order_staging")


def stage_products(spark: SparkSession, root: str) -> DataFrame:
    src = files.read_sources(spark, root, staging.PRODUCT_SOURCES)
    return store(spark, staging.stage_products(src), "product_staging")


def stage_leads(spark: SparkSession, root: str) -> DataFrame:
    src = files.read_sources(spark, root, staging.LEAD_SOURCES)
    return store(spark, staging.stage_leads(src), "mql_staging")


def enrich_order_products(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root), "temp_order")


def enrich_won_leads(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root), "temp_mql")


# ---------------------------------------------------------------- dimensions


def build_dim_order(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root), "dim_order")


def build_dim_time(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root), "dim_time")


def build_dim_payments(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root), "dim_payments")


def build_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root), "dim_customer")


def build_dim_customer_location(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root), "dim_customer_location")


def build_dim_seller_location(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root), "dim_seller_location")


def build_dim_products(spark: SparkSession, root: str, as_of: Day = None) -> DataFrame:
    return _build(spark, _wh(spark, root, as_of), "dim_products")


def build_dim_cate_translation(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root), "dim_cate_translation")


def build_dim_seller(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root), "dim_seller")


def build_dim_deals(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root), "dim_deals")


def build_dim_marketing_qualified_leads(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root), "dim_marketing_qualified_leads")


def dimension_incremental_append(spark: SparkSession, root: str, first_batch_before: Day) -> DataFrame:
    """Customer locations loaded in two batches: orders bought before a day, then all orders.

    Each batch's dimension is stored; the second keeps every key of the first and numbers new
    places after them. ``first_batch`` marks places present after the first batch.
    """
    w = _wh(spark, root)
    cut = F.lit(history.default_day(first_batch_before)).cast("timestamp_ntz")
    first = keyed_dimension(
        w.order_staging.where(F.col("order_purchase_timestamp") < cut), list(CUSTOMER_PLACE), "customer_location_id"
    )
    first = store(spark, first, "dim_customer_location_batch1")
    second = store(spark, append_members(first, w.order_staging, list(CUSTOMER_PLACE), "customer_location_id"), "dim_customer_location_batch2")
    return second.withColumn("first_batch", F.col("customer_location_id") <= F.lit(max_key(first, "customer_location_id")))


# ---------------------------------------------------------------- facts


def build_fact_order(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root, keep_facts=True), "fact_order")


def build_fact_order_literal(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root, keep_facts=True), "fact_order_literal")


def build_fact_marketing(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root, keep_facts=True), "fact_marketing")


def build_fact_marketing_literal(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root), "fact_marketing_literal")


def build_fact_cum_order(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root, keep_facts=True), "fact_cum_order")


def build_fact_cum_order_literal(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, _wh(spark, root), "fact_cum_order_literal")


def build_warehouse(spark: SparkSession, root: str, as_of: Day = None, out_dir: str | None = None) -> DataFrame:
    """Build, check and store all nineteen tables; returns (table_name, row_count)."""
    return build_all(_wh(spark, root, as_of, keep_facts=True), spark, out_dir)


# ---------------------------------------------------------------- checks


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root, keep_facts=True).foreign_key_report()


def check_column_rules(spark: SparkSession, root: str, as_of: Day = None) -> DataFrame:
    return quality.union_all(_wh(spark, root, as_of).rule_findings())


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.reconcile_counts(_wh(spark, root))


def approx_reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.reconcile_counts(_wh(spark, root), approx=True)


def staging_null_keys(spark: SparkSession, root: str) -> DataFrame:
    return reports.staging_null_keys(_wh(spark, root))


def preview_staging(spark: SparkSession, root: str) -> DataFrame:
    return reports.preview_staging(_order_rows(spark, root))


# ---------------------------------------------------------------- source audits


def profile_shape(spark: SparkSession, root: str) -> DataFrame:
    return audits.profile_shape(audits.stored_sources(spark, root))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return audits.profile_columns(spark, audits.stored_sources(spark, root))


def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    return audits.profile_nulls(audits.all_sources(spark, root))


def profile_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return audits.profile_value_counts(audits.all_sources(spark, root))


def approx_profile_distinct(spark: SparkSession, root: str) -> DataFrame:
    return audits.approx_profile_distinct(audits.all_sources(spark, root))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.check_primary_keys(audits.all_sources(spark, root))


def source_orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.source_orphan_audit(audits.all_sources(spark, root))


def merge_match_counts(spark: SparkSession, root: str) -> DataFrame:
    return audits.merge_match_counts(audits.all_sources(spark, root))


# ---------------------------------------------------------------- reports


def delivered_payments(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivered_payments(_wh(spark, root))


def customer_order_value(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_order_value(reports.delivered_payments(_wh(spark, root)))


def customer_order_value_literal(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_order_value(reports.delivered_payments(_wh(spark, root), literal=True))


def top_cities_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_cities_by_revenue(_wh(spark, root))


def top_cities_by_revenue_literal(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_cities_by_revenue(_wh(spark, root), literal=True)


def approx_top_cities_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_cities_by_revenue(_wh(spark, root), approx=True)


def customer_order_value_from_sources(spark: SparkSession, root: str) -> DataFrame:
    src = files.read_sources(spark, root, staging.ORDER_SOURCES + staging.PRODUCT_SOURCES)
    return reports.customer_order_value(reports.delivered_from_sources(src))


def top_cities_from_sources(spark: SparkSession, root: str) -> DataFrame:
    src = files.read_sources(spark, root, staging.ORDER_SOURCES + staging.PRODUCT_SOURCES)
    return reports.top_cities(reports.delivered_from_sources(src))


def monthly_delivered_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_delivered_revenue(_wh(spark, root))


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_mix_by_month(_wh(spark, root))


def delivery_delay_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_delay_by_state(_order_rows(spark, root))


def weekday_purchase_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_purchase_counts(_order_rows(spark, root))


def category_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    products = staging.stage_products(files.read_sources(spark, root, staging.PRODUCT_SOURCES))
    return reports.category_sales_summary(staging.enrich_order_products(_order_rows(spark, root), products))


def seller_revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.seller_revenue_by_state(_order_rows(spark, root))


def customer_reach_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_reach_by_state(_order_rows(spark, root))


def approx_customer_reach_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_reach_by_state(_order_rows(spark, root), approx=True)


def lead_conversion_by_origin(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return reports.lead_conversion_by_origin(w.mql_staging, w.fact_marketing)


def sales_rep_deal_counts(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return reports.sales_rep_deal_counts(w.dim_deals, w.fact_marketing)


def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return reports.unsold_products(w.fact_order, w.dim_products)


def won_lead_sales(spark: SparkSession, root: str) -> DataFrame:
    return sales.won_lead_sales(_wh(spark, root))


def review_scores_by_seller_state(spark: SparkSession, root: str, low: int = sales.LOW_SCORE) -> DataFrame:
    reviews = files.read_source(spark, root, "order_reviews")
    return sales.review_scores_by_seller_state(_wh(spark, root), reviews, low)


def customer_return_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_return_cohorts(_order_rows(spark, root))


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    tables = ("shop_orders", "order_lines", "order_payments")
    return reports.order_payment_reconciliation(files.read_sources(spark, root, tables))


def fact_order_product_versions(spark: SparkSession, root: str, product_history: DataFrame, as_of: Day = None) -> DataFrame:
    """The order fact with the product version of each purchase day; checked against its dimensions, then stored."""
    w = _wh(spark, root, as_of, keep_facts=True)
    fact = versioned_facts.fact_order_versions(w, product_history)
    return store(spark, fact, "fact_order_versions", versioned_facts.foreign_key_findings(w, fact, product_history))


def conform_city_names(spark: SparkSession, root: str) -> DataFrame:
    src = files.read_sources(spark, root, ("buyers", "merchants"))
    return wording.conform_city_names(src["buyers"], src["merchants"])


def products_bought_together(spark: SparkSession, root: str, least: int = baskets.LEAST_ORDERS) -> DataFrame:
    return baskets.products_bought_together(_order_rows(spark, root), least)


def complaint_words_by_category(spark: SparkSession, root: str, low: int = sales.LOW_SCORE) -> DataFrame:
    src = files.read_sources(spark, root, staging.ORDER_SOURCES + staging.PRODUCT_SOURCES + ("order_reviews",))
    rows = staging.enrich_order_products(staging.stage_orders(src), staging.stage_products(src))
    return wording.complaint_words_by_category(rows, src["order_reviews"], low)


def dashboard_sales_cube(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The sales cube of a stored warehouse, stored as a table; an unfinished warehouse is refused."""
    return store(spark, sales.sales_cube(StoredWarehouse(spark, warehouse_dir)), "sales_cube")


def late_delivery_risk(spark: SparkSession, root: str, day: Day = None) -> DataFrame:
    """The chance that each order placed on or after ``day`` arrives late, learned from those delivered before."""
    return delivery_risk.late_delivery_risk(files.read_sources(spark, root, delivery_risk.SOURCES), history.default_day(day))


def append_orders(spark: SparkSession, root: str, warehouse_dir: str, as_of: Day = None) -> DataFrame:
    """Add the orders under ``root`` that the stored warehouse lacks; returns the order fact with load numbers."""
    src = files.read_sources(spark, root, WAREHOUSE_SOURCES)
    return increments.append_orders(spark, warehouse_dir, src, as_of).table("fact_order", load_number=True)


# ---------------------------------------------------------------- history


def _changes(spark: SparkSession, root: str, name: str) -> DataFrame:
    return files.read_source(spark, root, name)


def scd2_apply_changes(spark: SparkSession, root: str, as_of: Day = None) -> DataFrame:
    w = _wh(spark, root, as_of)
    result = history.apply_product_changes(w.dim_products, _changes(spark, root, "product_changes"))
    return store(spark, result, "dim_products", [quality.key_violations(
        result.where(F.col("current_flag") == "Y"), "dim_products", ["product_id"]
    )])


def scd2_load_change_file(spark: SparkSession, root: str, folder: str, as_of: Day = None, lines_dir: str | None = None) -> DataFrame:
    """Product history after the text files in ``folder``; ``lines_dir`` gets the sorted lines, quarantine included."""
    changes = history.load_change_file(spark, folder, lines_dir or new_location(spark, "change_lines"))
    return store(spark, history.apply_product_changes(_wh(spark, root, as_of).dim_products, changes), "dim_products")


def scd2_apply_full_extract(spark: SparkSession, root: str, extract: DataFrame, day: Day = None, as_of: Day = None) -> DataFrame:
    """Product history after a full catalogue extract of ``day``; only products that differ get a version."""
    extract = materialise(extract.select(*PRODUCT_STAGING_COLUMNS).distinct())
    quality.enforce([quality.key_violations(extract, "extract", ["product_id"])])
    dim = _wh(spark, root, as_of).dim_products
    return store(spark, apply_extract(dim, extract, PRODUCT_VERSIONS, history.default_day(day)), "dim_products")


def scd2_replace_version(spark: SparkSession, root: str, product_id: str, values: DataFrame | dict, day: Day, as_of: Day = None) -> DataFrame:
    """Replace one product's current version on ``day`` (values: every product attribute)."""
    w = _wh(spark, root, as_of)
    dim = store(spark, w.dim_products, "dim_products")
    result = replace_version(dim, PRODUCT_VERSIONS, product_id, values, history.default_day(day))
    return store(spark, result, "dim_products")


def scd2_apply_in_batches(spark: SparkSession, root: str, as_of: Day = None, state_dir: str | None = None) -> DataFrame:
    w = _wh(spark, root, as_of)
    snapshots = SnapshotStore(spark, state_dir or new_location(spark, "dim_products_daily"))
    return history.apply_in_daily_batches(snapshots, w.dim_products, _changes(spark, root, "product_changes"))


def scd2_stream(spark: SparkSession, root: str, as_of: Day = None, state_dir: str | None = None) -> DataFrame:
    """Product history maintained from the product change files under ``root`` read as a stream."""
    w = _wh(spark, root, as_of)
    state = state_dir or new_location(spark, "dim_products_stream")
    return history.stream_product_changes(
        spark, root, SnapshotStore(spark, state), w.dim_products, f"{state}/_checkpoint", "product_changes*.parquet"
    )


def scd3_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    result = history.apply_customer_moves(w.dim_customer, _changes(spark, root, "customer_moves"))
    return store(spark, result, "dim_customer")


def scd3_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Customer cities maintained from the move files under ``root`` read as a stream."""
    w = _wh(spark, root)
    state = state_dir or new_location(spark, "dim_customer_stream")
    return history.stream_customer_moves(
        spark, root, SnapshotStore(spark, state), w.dim_customer, f"{state}/_checkpoint", "customer_moves*.parquet"
    )


def scd_history_lookup(spark: SparkSession, root: str, product_ids: DataFrame, as_of: Day = None) -> DataFrame:
    """Every version of the listed products (a one-column DataFrame of ids), in version order."""
    dim = scd2_apply_changes(spark, root, as_of)
    return versions_of(dim, PRODUCT_VERSIONS, product_ids).select(
        "product_id",
        "rowstartdate",
        "change_seq",
        "rowenddate",
        "current_flag",
        "product_description_lenght",
        "product_weight_g",
        "product_category_name_english",
    )


def product_version_as_of(spark: SparkSession, root: str, day: Day = None, as_of: Day = None) -> DataFrame:
    dim = scd2_apply_changes(spark, root, as_of)
    return version_as_of(dim, PRODUCT_VERSIONS, history.default_day(day)).select(
        "product_id",
        "rowstartdate",
        "change_seq",
        "product_category_name",
        "product_description_lenght",
        "product_weight_g",
        "product_category_name_english",
    )


def change_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Ignored change rows, written to a quarantine folder and summarised per change id."""
    w = _wh(spark, root)
    rejected = history.rejected_changes(
        _changes(spark, root, "product_changes"), _changes(spark, root, "customer_moves"), w.dim_customer
    )
    quarantine = new_location(spark, "quarantine")
    stored = {}
    for label, rows in rejected.items():
        path = f"{quarantine}/{label.replace('/', '_')}"
        files.write_table(rows, path)
        stored[label] = files.read_table(spark, path)
    return history.rejects_report(stored)


# ---------------------------------------------------------------- files


def csv_export_staging(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the three staging tables as CSV folders and verify each reads back unchanged."""
    return export_staging(spark, audits.staging_tables(files.read_sources(spark, root, _STAGING_SOURCES)), out_dir)


def csv_load_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Load an order staging CSV export by position with the declared schema; store and return it."""
    loaded = files.load_csv(spark, folder, ORDER_STAGING)
    return store(spark, loaded, "order_staging")


def csv_scan_inferred(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Read headered CSV folders, inferring column types; returns each inferred column and type."""
    return quality.column_types(spark, {name: files.read_csv_inferred(spark, path) for name, path in folders.items()})


def jdbc_sink(spark: SparkSession, root: str, url: str, table: str, options: dict | None = None) -> DataFrame:
    """Replace a database table with the product staging rows and return what the database holds."""
    rows = staging.stage_products(files.read_sources(spark, root, staging.PRODUCT_SOURCES))
    files.write_jdbc(rows, url, table, options)
    return files.read_jdbc(spark, url, table, options)


_STAGING_SOURCES = staging.ORDER_SOURCES + staging.PRODUCT_SOURCES + staging.LEAD_SOURCES
