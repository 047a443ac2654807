"""Every job with reference SQL gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck
from starmart.plans import jobs
from starmart.plans import reference_audit_sql as aref
from starmart.plans import reference_history_sql as href
from starmart.plans import reference_sales_sql as sref
from starmart.plans import reference_sql as ref
from starmart.plans.warehouse import PRODUCT_VERSIONS, Warehouse
from starmart.sources import files

AS_OF = dt.date(2024, 1, 1)


def _replace_version(spark, root):
    dim = Warehouse.from_path(spark, root, AS_OF).dim_products
    first_id = dim.agg(F.min("product_id")).first()[0]
    values = dim.where((F.col("product_id") == first_id) & (F.col("current_flag") == "Y")).withColumn(
        "product_description_lenght", F.col("product_description_lenght") + 1
    )
    return jobs.scd2_replace_version(spark, root, first_id, values.select(*PRODUCT_VERSIONS.attributes), "2024-02-01", AS_OF)


def _history_lookup(spark, root):
    changes = files.read_source(spark, root, "product_changes")
    ids = changes.groupBy("product_id").count().where(F.col("count") >= 3).select("product_id")
    return jobs.scd_history_lookup(spark, root, ids, AS_OF)


def _full_extract(spark, root):
    extract = jobs.scd2_apply_changes(spark, root, AS_OF).where(F.col("current_flag") == "Y")
    return jobs.scd2_apply_full_extract(spark, root, extract, "2024-07-01", AS_OF)


CASES = {
    "stage_orders": (jobs.stage_orders, ref.ORDER_STAGING),
    "stage_products": (jobs.stage_products, ref.PRODUCT_STAGING),
    "stage_leads": (jobs.stage_leads, ref.MQL_STAGING),
    "enrich_order_products": (jobs.enrich_order_products, ref.TEMP_ORDER),
    "enrich_won_leads": (jobs.enrich_won_leads, ref.TEMP_MQL),
    "dim_order": (jobs.build_dim_order, ref.DIM_SQL["dim_order"]),
    "dim_time": (jobs.build_dim_time, ref.DIM_SQL["dim_time"]),
    "dim_payments": (jobs.build_dim_payments, ref.DIM_SQL["dim_payments"]),
    "dim_customer": (jobs.build_dim_customer, ref.DIM_SQL["dim_customer"]),
    "dim_customer_location": (jobs.build_dim_customer_location, ref.DIM_SQL["dim_customer_location"]),
    "dim_seller_location": (jobs.build_dim_seller_location, ref.DIM_SQL["dim_seller_location"]),
    "dim_products": (lambda s, r: jobs.build_dim_products(s, r, AS_OF), ref.DIM_SQL["dim_products"]),
    "dim_cate_translation": (jobs.build_dim_cate_translation, ref.DIM_SQL["dim_cate_translation"]),
    "dim_seller": (jobs.build_dim_seller, ref.DIM_SQL["dim_seller"]),
    "dim_deals": (jobs.build_dim_deals, ref.DIM_SQL["dim_deals"]),
    "dim_marketing_qualified_leads": (jobs.build_dim_marketing_qualified_leads, ref.DIM_SQL["dim_marketing_qualified_leads"]),
    "fact_order": (jobs.build_fact_order, ref.FACT_ORDER),
    "fact_order_literal": (jobs.build_fact_order_literal, ref.FACT_ORDER_LITERAL),
    "fact_marketing": (jobs.build_fact_marketing, ref.FACT_MARKETING),
    "fact_marketing_literal": (jobs.build_fact_marketing_literal, ref.FACT_MARKETING_LITERAL),
    "fact_cum_order": (jobs.build_fact_cum_order, ref.FACT_CUM_ORDER),
    "fact_cum_order_literal": (jobs.build_fact_cum_order_literal, ref.FACT_CUM_ORDER_LITERAL),
    "build_warehouse": (lambda s, r: jobs.build_warehouse(s, r, AS_OF), ref.BUILD_WAREHOUSE),
    "check_foreign_keys": (jobs.check_foreign_keys, ref.CHECK_FOREIGN_KEYS),
    "check_column_rules": (jobs.check_column_rules, aref.CHECK_COLUMN_RULES),
    "check_primary_keys": (jobs.check_primary_keys, aref.CHECK_PRIMARY_KEYS),
    "reconcile_counts": (jobs.reconcile_counts, ref.RECONCILE_COUNTS),
    "staging_null_keys": (jobs.staging_null_keys, ref.STAGING_NULL_KEYS),
    "preview_staging": (jobs.preview_staging, ref.PREVIEW_STAGING),
    "source_orphan_audit": (jobs.source_orphan_audit, aref.SOURCE_ORPHAN_AUDIT),
    "merge_match_counts": (jobs.merge_match_counts, aref.MERGE_MATCH_COUNTS),
    "profile_shape": (jobs.profile_shape, aref.PROFILE_SHAPE),
    "profile_nulls": (jobs.profile_nulls, aref.PROFILE_NULLS),
    "profile_value_counts": (jobs.profile_value_counts, aref.PROFILE_VALUE_COUNTS),
    "delivered_payments": (jobs.delivered_payments, ref.DELIVERED_PAYMENTS),
    "customer_order_value": (jobs.customer_order_value, ref.CUSTOMER_ORDER_VALUE),
    "customer_order_value_literal": (jobs.customer_order_value_literal, ref.CUSTOMER_ORDER_VALUE_LITERAL),
    "customer_order_value_from_sources": (jobs.customer_order_value_from_sources, ref.CUSTOMER_ORDER_VALUE),
    "top_cities_by_revenue": (jobs.top_cities_by_revenue, ref.TOP_CITIES_BY_REVENUE),
    "top_cities_by_revenue_literal": (jobs.top_cities_by_revenue_literal, ref.TOP_CITIES_BY_REVENUE_LITERAL),
    "top_cities_from_sources": (jobs.top_cities_from_sources, ref.TOP_CITIES_BY_REVENUE),
    "monthly_delivered_revenue": (jobs.monthly_delivered_revenue, ref.MONTHLY_DELIVERED_REVENUE),
    "weekday_purchase_counts": (jobs.weekday_purchase_counts, ref.WEEKDAY_PURCHASE_COUNTS),
    "delivery_delay_by_state": (jobs.delivery_delay_by_state, ref.DELIVERY_DELAY_BY_STATE),
    "category_sales_summary": (jobs.category_sales_summary, ref.CATEGORY_SALES_SUMMARY),
    "seller_revenue_by_state": (jobs.seller_revenue_by_state, ref.SELLER_REVENUE_BY_STATE),
    "customer_reach_by_state": (jobs.customer_reach_by_state, ref.CUSTOMER_REACH_BY_STATE),
    "lead_conversion_by_origin": (jobs.lead_conversion_by_origin, ref.LEAD_CONVERSION_BY_ORIGIN),
    "sales_rep_deal_counts": (jobs.sales_rep_deal_counts, ref.SALES_REP_DEAL_COUNTS),
    "unsold_products": (jobs.unsold_products, ref.UNSOLD_PRODUCTS),
    "won_lead_sales": (jobs.won_lead_sales, sref.WON_LEAD_SALES),
    "products_bought_together": (jobs.products_bought_together, sref.PRODUCTS_BOUGHT_TOGETHER),
    "review_scores_by_seller_state": (jobs.review_scores_by_seller_state, sref.REVIEW_SCORES_BY_SELLER_STATE),
    "customer_return_cohorts": (jobs.customer_return_cohorts, sref.CUSTOMER_RETURN_COHORTS),
    "order_payment_reconciliation": (jobs.order_payment_reconciliation, sref.ORDER_PAYMENT_RECONCILIATION),
    "scd2_apply_full_extract": (_full_extract, sref.SCD2_APPLY_FULL_EXTRACT),
    "scd2_apply_changes": (lambda s, r: jobs.scd2_apply_changes(s, r, AS_OF), href.SCD2_APPLY_CHANGES),
    "scd2_replace_version": (_replace_version, href.SCD2_REPLACE_VERSION),
    "scd3_apply_changes": (jobs.scd3_apply_changes, href.SCD3_APPLY_CHANGES),
    "scd3_stream": (jobs.scd3_stream, href.SCD3_APPLY_CHANGES),
    "scd_history_lookup": (_history_lookup, href.SCD_HISTORY_LOOKUP),
    "product_version_as_of": (lambda s, r: jobs.product_version_as_of(s, r, "2024-03-31", AS_OF), href.PRODUCT_VERSION_AS_OF),
    "change_feed_rejects": (jobs.change_feed_rejects, href.CHANGE_FEED_REJECTS),
    "dimension_incremental_append": (
        lambda s, r: jobs.dimension_incremental_append(s, r, "2023-01-01"),
        href.DIMENSION_INCREMENTAL_APPEND,
    ),
}

# The small scale runs everything; the odd tables (NULLs, repeats, repeated keys) run the core.
ODD_CASES = (
    "stage_orders",
    "stage_products",
    "dim_time",
    "dim_payments",
    "dim_customer_location",
    "fact_order",
    "fact_order_literal",
    "fact_cum_order",
    "fact_marketing_literal",
    "customer_order_value",
    "top_cities_by_revenue",
    "customer_order_value_from_sources",
    "top_cities_from_sources",
    "scd2_apply_changes",
    "scd3_apply_changes",
    "change_feed_rejects",
    "merge_match_counts",
    "check_primary_keys",
    "profile_nulls",
    "delivery_delay_by_state",
    "products_bought_together",
    "won_lead_sales",
    "review_scores_by_seller_state",
    "customer_return_cohorts",
    "order_payment_reconciliation",
    "scd2_apply_full_extract",
)


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.001")
    job, sql = CASES[name]
    assert_same_rows(job(spark, root).collect(), duck(root).execute(sql).fetchall())


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_rows(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables beside the scale folders")
    job, sql = CASES[name]
    assert_same_rows(job(spark, root).collect(), duck(root).execute(sql).fetchall())
