"""Audits of the raw sources before loading: shape, types, missing values, keys and references."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.operators.merge import match_counts
from starmart.plans import staging
from starmart.sources.files import read_sources, stored_source
from starmart.sources.schemas import SOURCE_ORDER

# Columns whose value distribution the source audit lists.
CATEGORICAL_COLUMNS = (
    ("shop_orders", "order_status"),
    ("order_payments", "payment_type"),
    ("mql_leads", "origin"),
    ("closed_deals", "lead_type"),
    ("closed_deals", "business_type"),
    ("order_reviews", "review_score"),
)

# The key each raw table should have before loading.
SOURCE_KEYS = (
    ("shop_orders", ("order_id",)),
    ("order_lines", ("order_id", "order_item_id")),
    ("order_payments", ("order_id", "payment_sequential")),
    ("buyers", ("customer_id",)),
    ("merchants", ("seller_id",)),
    ("catalog_products", ("product_id",)),
    ("category_names", ("product_category_name",)),
    ("mql_leads", ("mql_id",)),
    ("closed_deals", ("mql_id",)),
    ("order_reviews", ("review_id", "order_id")),
    ("product_changes", ("change_id",)),
    ("customer_moves", ("change_id",)),
)

# (child table, column, parent table): references between raw tables, matched by column name.
SOURCE_REFERENCES = (
    ("order_lines", "order_id", "shop_orders"),
    ("order_lines", "product_id", "catalog_products"),
    ("order_lines", "seller_id", "merchants"),
    ("order_payments", "order_id", "shop_orders"),
    ("shop_orders", "customer_id", "buyers"),
    ("closed_deals", "mql_id", "mql_leads"),
    ("closed_deals", "seller_id", "merchants"),
    ("order_reviews", "order_id", "shop_orders"),
    ("product_changes", "product_id", "catalog_products"),
    ("customer_moves", "customer_id", "buyers"),
)


def all_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_sources(spark, root, SOURCE_ORDER)


def stored_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every source as its files describe it, to profile what has really arrived."""
    return {name: stored_source(spark, root, name) for name in SOURCE_ORDER}


def profile_shape(src: Mapping[str, DataFrame]) -> DataFrame:
    return quality.shape(src)


def profile_columns(spark: SparkSession, src: Mapping[str, DataFrame]) -> DataFrame:
    return quality.column_types(spark, src)


def profile_nulls(src: Mapping[str, DataFrame]) -> DataFrame:
    return quality.null_counts(src)


def approx_profile_distinct(src: Mapping[str, DataFrame]) -> DataFrame:
    return quality.approx_distinct(src)


def profile_value_counts(src: Mapping[str, DataFrame]) -> DataFrame:
    counts = quality.union_all([quality.value_counts(src[t], t, c) for t, c in CATEGORICAL_COLUMNS])
    return counts.orderBy(
        "table_name", "column_name", F.col("row_count").desc(), F.col("value").asc_nulls_last()
    )


def check_primary_keys(src: Mapping[str, DataFrame]) -> DataFrame:
    return quality.union_all([quality.key_summary(src[t], t, list(k)) for t, k in SOURCE_KEYS])


def source_orphan_audit(src: Mapping[str, DataFrame]) -> DataFrame:
    return quality.union_all(
        [
            quality.orphans(src[child], column, src[parent]).select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "orphan_rows",
                "orphan_values",
            )
            for child, column, parent in SOURCE_REFERENCES
        ]
    )


def merge_match_counts(src: Mapping[str, DataFrame]) -> DataFrame:
    """Matched pairs and unmatched rows of each side for the six staging merges.

    The four order merges follow the staging chain: each left side is the inner result of the
    previous merge, restricted to the columns the next key needs.
    """
    orders_items = src["shop_orders"].select("order_id", "customer_id").join(
        src["order_lines"].select("order_id", "seller_id"), "order_id"
    )
    items_customers = orders_items.join(src["buyers"].select("customer_id"), "customer_id")
    customers_sellers = items_customers.join(src["merchants"].select("seller_id"), "seller_id")
    merges = (
        ("orders_items", src["shop_orders"], src["order_lines"], ["order_id"], False),
        ("items_customers", orders_items, src["buyers"], ["customer_id"], False),
        ("customers_sellers", items_customers, src["merchants"], ["seller_id"], False),
        ("sellers_payments", customers_sellers, src["order_payments"], ["order_id"], False),
        ("products_categories", src["catalog_products"], src["category_names"], ["product_category_name"], True),
        ("leads_deals", src["mql_leads"], src["closed_deals"], ["mql_id"], False),
    )
    frames = []
    for name, left, right, on, null_safe in merges:
        counts = match_counts(left.select(*on), right.select(*on), on, null_safe)
        frames.append(
            counts.selectExpr(
                f"'{name}' AS merge_name",
                "stack(3, 'both', both, 'left_only', left_only, 'right_only', right_only) AS (side, row_count)",
            )
        )
    return quality.union_all(frames)


def staging_tables(src: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "order_staging": staging.stage_orders(src),
        "product_staging": staging.stage_products(src),
        "mql_staging": staging.stage_leads(src),
    }
