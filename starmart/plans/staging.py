"""Staging: raw sources merged into the three wide staging tables and the two enriched tables.

Join order is chosen for scale. Orders meet buyers on ``customer_id`` and lines meet sellers
on ``seller_id`` first, so the order-line table is shuffled once, on ``order_id``, where it
meets the orders and then the payments, which reuse that partitioning. Small sides (sellers,
category names) are broadcast by Spark when their measured size allows; otherwise adaptive
execution splits the busy seller's partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.compact import pack_ids, unpack_ids
from starmart.operators.merge import merge
from starmart.sources.schemas import (
    DROPPED_DEAL_COLUMNS,
    MQL_STAGING,
    ORDER_STAGING,
    PRODUCT_STAGING,
    SELLER_PLACE,
    names,
)

ORDER_SOURCES = ("shop_orders", "order_lines", "buyers", "merchants", "order_payments")
PRODUCT_SOURCES = ("catalog_products", "category_names")
LEAD_SOURCES = ("mql_leads", "closed_deals")

TEMP_ORDER_COLUMNS = (
    ["order_id", "product_id", "customer_id", "order_status"]
    + names(ORDER_STAGING)[3:8]
    + ["order_item_id", "seller_id", "shipping_limit_date", "price", "freight_value"]
    + names(ORDER_STAGING)[14:]
    + names(PRODUCT_STAGING)[1:]
)
TEMP_MQL_COLUMNS = [
    "mql_id",
    "seller_id",
    "first_contact_date",
    "origin",
    "sdr_id",
    "sr_id",
    "won_date",
    "business_segment",
    "lead_type",
    "lead_behaviour_profile",
    "business_type",
    "declared_monthly_revenue",
    *SELLER_PLACE,
]

# Largest number of output rows one generated row may expand into (see ``expand``).
CHUNK_ROWS = 10_000


def stage_orders(src: Mapping[str, DataFrame]) -> DataFrame:
    """One row per order line x payment of its order, with its order, buyer and seller; all inner."""
    order_buyer = pack_ids(src["shop_orders"]).join(pack_ids(src["buyers"]), "customer_id")
    line_seller = pack_ids(src["order_lines"].join(src["merchants"], "seller_id"))
    wide = line_seller.join(order_buyer, "order_id").join(pack_ids(src["order_payments"]), "order_id")
    return unpack_ids(wide.select(*names(ORDER_STAGING)))


def stage_products(src: Mapping[str, DataFrame]) -> DataFrame:
    """Products with their English category name; untranslated categories drop out.

    Names match as exact text, and a NULL name matches a NULL name.
    """
    merged = merge(src["catalog_products"], src["category_names"], ["product_category_name"], "inner", null_safe=True)
    return merged.select(*names(PRODUCT_STAGING))


def drop_existing(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Drop columns that must exist; Spark would silently ignore a misspelt name."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns: {missing}")
    return df.drop(*columns)


def stage_leads(src: Mapping[str, DataFrame]) -> DataFrame:
    """Every lead with its closed deal, if any; the four sparse deal columns are left out."""
    deals = drop_existing(src["closed_deals"], DROPPED_DEAL_COLUMNS)
    return src["mql_leads"].join(deals, "mql_id", "left").select(*names(MQL_STAGING))


def enrich_order_products(order_staging: DataFrame, product_staging: DataFrame) -> DataFrame:
    """Order rows with their staged product's attributes; rows without a staged product drop out.

    Columns that ``order_staging`` has beyond the staged ones follow.
    """
    further = [c for c in order_staging.columns if c not in names(ORDER_STAGING)]
    return order_staging.join(product_staging, "product_id").select(*TEMP_ORDER_COLUMNS, *further)


def won_lead_slices(mql_staging: DataFrame, order_staging: DataFrame) -> DataFrame:
    """Won leads paired with their seller's staged order rows, counted instead of listed.

    The order side is reduced to a row count per (seller, seller place, input partition) before
    any shuffle, so the busy seller is counted on the map side and its rows arrive as one slice
    per input partition. Each output row carries ``_n``, the number of order rows it stands for;
    ``expand`` turns it back into rows.
    """
    slices = order_staging.groupBy(
        "seller_id", *SELLER_PLACE, F.spark_partition_id().alias("_slice")
    ).agg(F.count(F.lit(1)).alias("_n"))
    leads = mql_staging.where(F.col("seller_id").isNotNull()).drop(*[c for c in SELLER_PLACE if c in mql_staging.columns])
    return leads.join(slices, "seller_id")


def expand(slices: DataFrame, columns: list[str]) -> DataFrame:
    """Repeat each row ``_n`` times, spreading hot rows over many tasks.

    A row is first cut into chunks of at most ``CHUNK_ROWS`` and the chunks are spread by a
    fixed-size repartition (so adaptive execution does not fold them back into one task);
    only then is each chunk expanded, one bounded array at a time.
    """
    parts = int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked = slices.select(
        *columns,
        F.col("_n"),
        F.col("_slice"),
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / CHUNK_ROWS).cast("int"))).alias("_chunk"),
    ).withColumn("_rows", F.least(F.lit(CHUNK_ROWS), F.col("_n") - F.col("_chunk") * CHUNK_ROWS))
    spread = chunked.repartition(parts, F.col(columns[0]), F.col("_slice"), F.col("_chunk"))
    return spread.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int"))).alias("_i")).drop("_i")


def enrich_won_leads(mql_staging: DataFrame, order_staging: DataFrame) -> DataFrame:
    """Won leads repeated once per staged order row of their seller, with the seller's place."""
    return expand(won_lead_slices(mql_staging, order_staging), TEMP_MQL_COLUMNS)
