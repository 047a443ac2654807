"""Declared schemas of the raw marketplace sources and of the warehouse tables.

Every pipeline reads its inputs with these schemas instead of inferring types, so a changed
file fails loudly and zip prefixes stay text (leading zeros kept). Timestamps carry no time
zone (``timestamp_ntz``); money, sizes and counters are doubles, as in the source files.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
TS = T.TimestampNTZType()
DT = T.DateType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_COLUMNS = (
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)
LINE_COLUMNS = (
    ("order_id", S),
    ("order_item_id", D),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", TS),
    ("price", D),
    ("freight_value", D),
)
PAYMENT_COLUMNS = (
    ("order_id", S),
    ("payment_sequential", D),
    ("payment_type", S),
    ("payment_installments", D),
    ("payment_value", D),
)
BUYER_COLUMNS = (
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", S),
    ("customer_city", S),
    ("customer_state", S),
)
MERCHANT_COLUMNS = (
    ("seller_id", S),
    ("seller_zip_code_prefix", S),
    ("seller_city", S),
    ("seller_state", S),
)
PRODUCT_MEASURES = (
    ("product_name_lenght", D),
    ("product_description_lenght", D),
    ("product_photos_qty", D),
    ("product_weight_g", D),
    ("product_length_cm", D),
    ("product_height_cm", D),
    ("product_width_cm", D),
)
PRODUCT_COLUMNS = (("product_id", S), ("product_category_name", S)) + PRODUCT_MEASURES
CATEGORY_COLUMNS = (("product_category_name", S), ("product_category_name_english", S))
LEAD_COLUMNS = (
    ("mql_id", S),
    ("first_contact_date", TS),
    ("landing_page_id", S),
    ("origin", S),
)
DEAL_COLUMNS = (
    ("mql_id", S),
    ("seller_id", S),
    ("sdr_id", S),
    ("sr_id", S),
    ("won_date", TS),
    ("business_segment", S),
    ("lead_type", S),
    ("lead_behaviour_profile", S),
    ("has_company", B),
    ("has_gtin", B),
    ("average_stock", S),
    ("business_type", S),
    ("declared_product_catalog_size", D),
    ("declared_monthly_revenue", D),
)
REVIEW_COLUMNS = (
    ("review_id", S),
    ("order_id", S),
    ("review_score", I),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)
PRODUCT_CHANGE_COLUMNS = (
    (("change_id", L),)
    + PRODUCT_COLUMNS
    + (("product_category_name_english", S), ("change_date", DT), ("change_seq", L), ("staged_at", TS))
)
CUSTOMER_MOVE_COLUMNS = (
    ("change_id", L),
    ("customer_id", S),
    ("customer_city", S),
    ("change_date", DT),
    ("change_seq", L),
    ("staged_at", TS),
)

# Raw source tables, by the file name they are stored under.
SOURCES: dict[str, T.StructType] = {
    "shop_orders": struct(*ORDER_COLUMNS),
    "order_lines": struct(*LINE_COLUMNS),
    "order_payments": struct(*PAYMENT_COLUMNS),
    "buyers": struct(*BUYER_COLUMNS),
    "merchants": struct(*MERCHANT_COLUMNS),
    "catalog_products": struct(*PRODUCT_COLUMNS),
    "category_names": struct(*CATEGORY_COLUMNS),
    "mql_leads": struct(*LEAD_COLUMNS),
    "closed_deals": struct(*DEAL_COLUMNS),
    "order_reviews": struct(*REVIEW_COLUMNS),
    "product_changes": struct(*PRODUCT_CHANGE_COLUMNS),
    "customer_moves": struct(*CUSTOMER_MOVE_COLUMNS),
}

# The order in which source tables are listed by the profiling jobs.
SOURCE_ORDER = (
    "shop_orders",
    "order_lines",
    "order_payments",
    "buyers",
    "merchants",
    "catalog_products",
    "category_names",
    "mql_leads",
    "closed_deals",
    "order_reviews",
    "product_changes",
    "customer_moves",
)

# Deal columns that are too sparse to stage.
DROPPED_DEAL_COLUMNS = ("has_company", "has_gtin", "average_stock", "declared_product_catalog_size")

ORDER_STAGING = struct(
    *ORDER_COLUMNS,
    *[c for c in LINE_COLUMNS if c[0] != "order_id"],
    *[c for c in BUYER_COLUMNS if c[0] != "customer_id"],
    *[c for c in MERCHANT_COLUMNS if c[0] != "seller_id"],
    *[c for c in PAYMENT_COLUMNS if c[0] != "order_id"],
)
PRODUCT_STAGING = struct(*PRODUCT_COLUMNS, ("product_category_name_english", S))
MQL_STAGING = struct(
    *LEAD_COLUMNS,
    *[c for c in DEAL_COLUMNS if c[0] != "mql_id" and c[0] not in DROPPED_DEAL_COLUMNS],
)

STAGING: dict[str, T.StructType] = {
    "order_staging": ORDER_STAGING,
    "product_staging": PRODUCT_STAGING,
    "mql_staging": MQL_STAGING,
}

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PAYMENT_ATTRIBUTES = ("payment_sequential", "payment_type", "payment_installments", "payment_value")
CUSTOMER_PLACE = ("customer_zip_code_prefix", "customer_city", "customer_state")
SELLER_PLACE = ("seller_zip_code_prefix", "seller_city", "seller_state")
PRODUCT_STAGING_COLUMNS = tuple(f.name for f in PRODUCT_STAGING.fields)
MEASURE_NAMES = tuple(name for name, _ in PRODUCT_MEASURES)
HISTORY_COLUMNS = ("current_flag", "rowstartdate", "rowenddate", "change_seq")

# Declared text limits of the staging tables: ids allow 300 characters, other text 100.
LONG_TEXT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "seller_id",
    "customer_unique_id",
    "mql_id",
    "landing_page_id",
    "sdr_id",
    "sr_id",
)
ID_TEXT_LIMIT = 300
TEXT_LIMIT = 100


def text_limit(column: str) -> int:
    return ID_TEXT_LIMIT if column in LONG_TEXT_COLUMNS else TEXT_LIMIT


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
