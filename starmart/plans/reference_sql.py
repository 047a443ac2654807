"""Reference SQL for the warehouse jobs, written as plain DuckDB queries over the raw tables.

Each constant is a complete query over views named like the source tables. The test suite runs
them in DuckDB and compares the results with the Spark jobs. They are written the direct way
(self-joins, ``row_number()`` over the whole table, correlated counts) to state what a job
returns, not how it should run at scale. Surrogate keys are numbered in natural-key order with
NULLs last, as the Spark jobs number them; money is summed exactly in cents.
"""

from __future__ import annotations


def with_tables(body: str, **tables: str) -> str:
    """Prefix ``body`` with one common table expression per keyword."""
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in tables.items())
    return f"WITH {ctes}\n{body}"


def money_sum(expr: str) -> str:
    return f"CAST(SUM(CAST({expr} AS DECIMAL(18,2))) AS DOUBLE)"


def money_mean(expr: str) -> str:
    return f"(CAST(SUM(CAST({expr} AS DECIMAL(18,2))) AS DOUBLE) / CAST(COUNT({expr}) AS DOUBLE))"


AS_OF = "DATE '2024-01-01'"

# ---------------------------------------------------------------- staging

ORDER_STAGING = """SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
  o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
  l.order_item_id, l.product_id, l.seller_id, l.shipping_limit_date, l.price, l.freight_value,
  b.customer_unique_id, b.customer_zip_code_prefix, b.customer_city, b.customer_state,
  m.seller_zip_code_prefix, m.seller_city, m.seller_state,
  p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value
FROM order_lines l
JOIN shop_orders o ON o.order_id = l.order_id
JOIN buyers b ON b.customer_id = o.customer_id
JOIN merchants m ON m.seller_id = l.seller_id
JOIN order_payments p ON p.order_id = o.order_id"""

PRODUCT_STAGING = """SELECT p.product_id, p.product_category_name, p.product_name_lenght, p.product_description_lenght,
  p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
  c.product_category_name_english
FROM catalog_products p
JOIN category_names c ON p.product_category_name IS NOT DISTINCT FROM c.product_category_name"""

MQL_STAGING = """SELECT l.mql_id, l.first_contact_date, l.landing_page_id, l.origin, d.seller_id, d.sdr_id, d.sr_id,
  d.won_date, d.business_segment, d.lead_type, d.lead_behaviour_profile, d.business_type,
  d.declared_monthly_revenue
FROM mql_leads l LEFT JOIN closed_deals d ON d.mql_id = l.mql_id"""

STAGING = {"order_staging": ORDER_STAGING, "product_staging": PRODUCT_STAGING, "mql_staging": MQL_STAGING}

TEMP_ORDER_BODY = """SELECT s.order_id, p.product_id, s.customer_id, s.order_status, s.order_purchase_timestamp,
  s.order_approved_at, s.order_delivered_carrier_date, s.order_delivered_customer_date,
  s.order_estimated_delivery_date, s.order_item_id, s.seller_id, s.shipping_limit_date, s.price, s.freight_value,
  s.customer_unique_id, s.customer_zip_code_prefix, s.customer_city, s.customer_state,
  s.seller_zip_code_prefix, s.seller_city, s.seller_state, s.payment_sequential, s.payment_type,
  s.payment_installments, s.payment_value, p.product_category_name, p.product_name_lenght,
  p.product_description_lenght, p.product_photos_qty, p.product_weight_g, p.product_length_cm,
  p.product_height_cm, p.product_width_cm, p.product_category_name_english
FROM order_staging s JOIN product_staging p ON s.product_id = p.product_id"""

TEMP_MQL_BODY = """SELECT q.mql_id, s.seller_id, q.first_contact_date, q.origin, q.sdr_id, q.sr_id, q.won_date,
  q.business_segment, q.lead_type, q.lead_behaviour_profile, q.business_type, q.declared_monthly_revenue,
  s.seller_zip_code_prefix, s.seller_city, s.seller_state
FROM order_staging s JOIN mql_staging q ON q.seller_id = s.seller_id"""

TEMP_ORDER = with_tables(TEMP_ORDER_BODY, order_staging=ORDER_STAGING, product_staging=PRODUCT_STAGING)
TEMP_MQL = with_tables(TEMP_MQL_BODY, order_staging=ORDER_STAGING, mql_staging=MQL_STAGING)

# ---------------------------------------------------------------- dimensions

TS5 = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def _keyed(key: str, cols: list[str], source: str) -> str:
    listed = ", ".join(cols)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in cols)
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {key}, {listed}\n"
        f"FROM (SELECT DISTINCT {listed} FROM {source}) m"
    )


DIM_ORDER_BODY = "SELECT DISTINCT order_id, CAST(NULL AS DOUBLE) AS order_item_id, order_status FROM order_staging"
DIM_TIME_BODY = f"""SELECT time_id, order_purchase_timestamp,
  CAST(year(order_purchase_timestamp) AS INTEGER) AS order_purchase_year,
  CAST(quarter(order_purchase_timestamp) AS INTEGER) AS order_purchase_quarter,
  CAST(month(order_purchase_timestamp) AS INTEGER) AS order_purchase_month,
  strftime(order_purchase_timestamp, '%b') AS order_purchase_month_name,
  CAST(day(order_purchase_timestamp) AS INTEGER) AS order_purchase_day,
  CAST(dayofweek(order_purchase_timestamp) AS INTEGER) AS order_purchase_dow,
  strftime(order_purchase_timestamp, '%a') AS order_purchase_day_name,
  order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM ({_keyed("time_id", TS5, "order_staging")}) k"""
DIM_PAYMENTS_BODY = _keyed(
    "payment_id", ["payment_sequential", "payment_type", "payment_installments", "payment_value"], "order_staging"
)
DIM_CUSTOMER_BODY = """SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
  'Unknown' AS previous_city, 'Unknown' AS present_city FROM order_staging"""
DIM_CUSTOMER_LOCATION_BODY = _keyed(
    "customer_location_id", ["customer_zip_code_prefix", "customer_city", "customer_state"], "order_staging"
)
DIM_SELLER_LOCATION_BODY = _keyed(
    "seller_location_id", ["seller_zip_code_prefix", "seller_city", "seller_state"], "order_staging"
)
PRODUCT_COLUMNS = [
    "product_id",
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "product_category_name_english",
]
DIM_PRODUCTS_BODY = f"""SELECT k.*, 'Y' AS current_flag, {AS_OF} AS rowstartdate, DATE '9999-12-31' AS rowenddate,
  CAST(0 AS BIGINT) AS change_seq
FROM ({_keyed("product_unique_id", PRODUCT_COLUMNS, "product_staging")}) k"""
DIM_CATE_TRANSLATION_BODY = "SELECT DISTINCT product_category_name, product_category_name_english FROM product_staging"
DIM_SELLER_BODY = "SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM order_staging"
DIM_DEALS_BODY = _keyed("deal_id", ["sdr_id", "sr_id"], "mql_staging")
DIM_MQL_BODY = "SELECT DISTINCT mql_id, first_contact_date, landing_page_id, origin FROM mql_staging"

DIMENSIONS = {
    "dim_order": DIM_ORDER_BODY,
    "dim_time": DIM_TIME_BODY,
    "dim_payments": DIM_PAYMENTS_BODY,
    "dim_customer": DIM_CUSTOMER_BODY,
    "dim_customer_location": DIM_CUSTOMER_LOCATION_BODY,
    "dim_seller_location": DIM_SELLER_LOCATION_BODY,
    "dim_products": DIM_PRODUCTS_BODY,
    "dim_cate_translation": DIM_CATE_TRANSLATION_BODY,
    "dim_seller": DIM_SELLER_BODY,
    "dim_deals": DIM_DEALS_BODY,
    "dim_marketing_qualified_leads": DIM_MQL_BODY,
}


def _time_match(literal: bool) -> str:
    if literal:
        return "t.order_purchase_timestamp = r.order_purchase_timestamp"
    return " AND ".join(f"t.{c} IS NOT DISTINCT FROM r.{c}" for c in TS5)


PAY_MATCH = """p.payment_sequential = r.payment_sequential AND p.payment_type = r.payment_type
  AND p.payment_installments = r.payment_installments AND p.payment_value = r.payment_value"""


def fact_order_body(literal: bool) -> str:
    current = "" if literal else "WHERE current_flag = 'Y'"
    return f""", products AS (SELECT * FROM dim_products {current}),
sold AS (
SELECT r.order_id, t.time_id, r.customer_id, cl.customer_location_id, r.seller_id, sl.seller_location_id,
  p.payment_id, d.product_unique_id, r.order_item_id, r.shipping_limit_date, r.order_status,
  p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value, r.price, r.freight_value,
  d.product_photos_qty, d.product_weight_g, d.product_length_cm, d.product_height_cm, d.product_width_cm
FROM temp_order r
JOIN dim_time t ON {_time_match(literal)}
JOIN dim_customer_location cl ON cl.customer_zip_code_prefix = r.customer_zip_code_prefix
  AND cl.customer_city = r.customer_city AND cl.customer_state = r.customer_state
JOIN dim_seller_location sl ON sl.seller_zip_code_prefix = r.seller_zip_code_prefix
  AND sl.seller_city = r.seller_city AND sl.seller_state = r.seller_state
JOIN dim_payments p ON {PAY_MATCH}
JOIN products d ON d.product_id = r.product_id)
SELECT * FROM sold
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, d.product_unique_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  NULL, NULL, d.product_photos_qty, d.product_weight_g, d.product_length_cm, d.product_height_cm, d.product_width_cm
FROM products d WHERE d.product_unique_id NOT IN (SELECT product_unique_id FROM sold)"""


def fact_cum_order_body(literal: bool) -> str:
    return f"""SELECT t.time_id, p.payment_id, r.order_id,
  {money_mean("r.freight_value")} AS avg_freight_value,
  {money_mean("r.payment_value")} AS avg_payment_value,
  {money_mean("r.price")} AS avg_price
FROM temp_order r
JOIN dim_time t ON {_time_match(literal)}
JOIN dim_payments p ON {PAY_MATCH}
GROUP BY 1, 2, 3"""


FACT_MARKETING_BODY = """SELECT q.mql_id, q.seller_id, d.deal_id, q.business_segment, q.lead_type, q.first_contact_date,
  q.won_date, q.lead_behaviour_profile, q.business_type, q.declared_monthly_revenue
FROM mql_staging q JOIN dim_deals d ON d.sdr_id = q.sdr_id AND d.sr_id = q.sr_id
WHERE q.seller_id IN (SELECT seller_id FROM order_staging)"""

FACT_MARKETING_LITERAL_BODY = """SELECT q.mql_id, q.seller_id, d.deal_id, q.business_segment, q.lead_type, q.first_contact_date,
  q.won_date, q.lead_behaviour_profile, q.business_type, q.declared_monthly_revenue
FROM temp_mql q JOIN dim_deals d ON d.sdr_id = q.sdr_id AND d.sr_id = q.sr_id"""


def over_warehouse(body: str, literal: bool = False, fact: bool = True, **extra: str) -> str:
    """``body`` over staging, enriched tables, dimensions, the order fact and ``extra`` tables."""
    tables = dict(STAGING)
    tables["temp_order"] = TEMP_ORDER_BODY
    tables["temp_mql"] = TEMP_MQL_BODY
    tables.update(DIMENSIONS)
    if fact:
        sold, _, unsold = fact_order_body(literal).partition("SELECT * FROM sold\nUNION ALL\n")
        head = with_tables("", **tables).rstrip()
        tail = "".join(f",\n{name} AS (\n{sql}\n)" for name, sql in extra.items())
        return f"{head}{sold},\nfact_order AS (SELECT * FROM sold UNION ALL {unsold}){tail}\n{body}"
    tables.update(extra)
    return with_tables(body, **tables)


def staging_query(body: str) -> str:
    return with_tables(body, **STAGING)


DIM_SQL = {name: over_warehouse(f"SELECT * FROM {name}", fact=False) for name in DIMENSIONS}
FACT_ORDER = over_warehouse("SELECT * FROM fact_order")
FACT_ORDER_LITERAL = over_warehouse("SELECT * FROM fact_order", literal=True)
FACT_CUM_ORDER = over_warehouse(fact_cum_order_body(False), fact=False)
FACT_CUM_ORDER_LITERAL = over_warehouse(fact_cum_order_body(True), fact=False)
FACT_MARKETING = over_warehouse(FACT_MARKETING_BODY, fact=False)
FACT_MARKETING_LITERAL = over_warehouse(FACT_MARKETING_LITERAL_BODY, fact=False)

# ---------------------------------------------------------------- reports

DELIVERED_BODY = """SELECT DISTINCT c.customer_unique_id, f.customer_id, f.order_id, {place}.customer_city, {place}.customer_state,
  o.order_status, t.order_delivered_customer_date, p.payment_value
FROM fact_order f
JOIN dim_customer c ON c.customer_id = f.customer_id
JOIN dim_customer_location cl ON cl.customer_location_id = f.customer_location_id
JOIN dim_order o ON o.order_id = f.order_id
JOIN dim_time t ON t.time_id = f.time_id
JOIN dim_payments p ON p.payment_id = f.payment_id
WHERE f.order_id IS NOT NULL AND o.order_status = 'delivered' AND t.order_delivered_customer_date IS NOT NULL"""


def delivered(place: str = "c") -> str:
    return DELIVERED_BODY.format(place=place)


COV_BODY = f"""SELECT customer_unique_id, COUNT(order_id) AS total_orders_by_customers,
  {money_mean("payment_value")} AS total_payment_by_customers, customer_city, customer_state
FROM delivered GROUP BY customer_unique_id, customer_city, customer_state
ORDER BY customer_unique_id NULLS LAST"""

TOP_BODY = f"""SELECT customer_city, customer_state, COUNT(DISTINCT order_id) AS total_orders,
  {money_sum("payment_value")} AS total_customers_payment
FROM delivered GROUP BY customer_city, customer_state
ORDER BY total_customers_payment DESC, customer_city NULLS LAST, customer_state NULLS LAST LIMIT 5"""


def report(body: str, literal: bool = False, place: str = "c") -> str:
    """``body`` over a ``delivered`` table of delivered payment tuples."""
    return over_warehouse(body, literal, delivered=delivered(place))


DELIVERED_PAYMENTS = over_warehouse(delivered())
CUSTOMER_ORDER_VALUE = report(COV_BODY)
CUSTOMER_ORDER_VALUE_LITERAL = report(COV_BODY, literal=True)
TOP_CITIES_BY_REVENUE = report(TOP_BODY, place="cl")
TOP_CITIES_BY_REVENUE_LITERAL = report(TOP_BODY, literal=True, place="cl")

MONTHLY_DELIVERED_REVENUE = over_warehouse(
    f"""SELECT order_purchase_year, order_purchase_month, COUNT(DISTINCT order_id) AS total_orders,
  {money_sum("payment_value")} AS total_payment
FROM (SELECT DISTINCT d.*, t.order_purchase_year, t.order_purchase_month
      FROM ({delivered().replace("SELECT DISTINCT", "SELECT DISTINCT f.time_id,", 1)}) d
      JOIN dim_time t ON t.time_id = d.time_id) x
GROUP BY 1, 2"""
)

DELIVERY_DELAY_BY_STATE = staging_query(
    """SELECT customer_state, COUNT(DISTINCT order_id) AS orders,
  CAST(SUM(CAST(delay AS DECIMAL(38,0))) AS DOUBLE) / CAST(COUNT(delay) AS DOUBLE) / 86400000000 AS mean_delay_days,
  CAST(COUNT(*) FILTER (WHERE delay > 0) AS DOUBLE) / CAST(COUNT(delay) AS DOUBLE) AS late_share
FROM (SELECT DISTINCT order_id, customer_state,
        epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date) AS delay
      FROM order_staging
      WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL) d
GROUP BY 1"""
)

WEEKDAY_PURCHASE_COUNTS = staging_query(
    """SELECT CAST(dayofweek(order_purchase_timestamp) AS INTEGER) AS order_purchase_dow,
  strftime(order_purchase_timestamp, '%a') AS order_purchase_day_name, COUNT(DISTINCT order_id) AS orders
FROM order_staging GROUP BY 1, 2"""
)

CATEGORY_SALES_SUMMARY = over_warehouse(
    f"""SELECT product_category_name_english, COUNT(*) AS items, COUNT(DISTINCT order_id) AS orders,
  {money_mean("price")} AS avg_price, {money_mean("freight_value")} AS avg_freight_value
FROM (SELECT DISTINCT order_id, order_item_id, product_category_name_english, price, freight_value FROM temp_order) l
GROUP BY 1""",
    fact=False,
)

SELLER_REVENUE_BY_STATE = staging_query(
    f"""SELECT seller_state, COUNT(DISTINCT seller_id) AS sellers, COUNT(*) AS items,
  {money_sum("price")} AS item_revenue
FROM (SELECT DISTINCT order_id, order_item_id, seller_id, seller_state, price FROM order_staging) l
GROUP BY 1"""
)

CUSTOMER_REACH_BY_STATE = staging_query(
    """SELECT customer_state, COUNT(DISTINCT customer_unique_id) AS customers, COUNT(DISTINCT customer_id) AS customer_ids,
  COUNT(DISTINCT order_id) AS orders FROM order_staging GROUP BY 1"""
)

LEAD_CONVERSION_BY_ORIGIN = over_warehouse(
    """SELECT origin, COUNT(DISTINCT mql_id) AS leads,
  COUNT(DISTINCT CASE WHEN seller_id IS NOT NULL THEN mql_id END) AS won,
  COUNT(DISTINCT CASE WHEN mql_id IN (SELECT mql_id FROM fm) THEN mql_id END) AS won_with_sales
FROM mql_staging GROUP BY 1""",
    fact=False,
    fm=FACT_MARKETING_BODY,
)

SALES_REP_DEAL_COUNTS = over_warehouse(
    f"""SELECT d.sdr_id, d.sr_id, COUNT(fm.mql_id) AS won_leads,
  COALESCE({money_sum("fm.declared_monthly_revenue")}, 0.0) AS declared_revenue
FROM dim_deals d LEFT JOIN fm ON fm.deal_id = d.deal_id GROUP BY d.deal_id, d.sdr_id, d.sr_id""",
    fact=False,
    fm=FACT_MARKETING_BODY,
)

UNSOLD_PRODUCTS = over_warehouse(
    """SELECT d.product_id, d.product_category_name, d.product_category_name_english
FROM fact_order f JOIN dim_products d ON d.product_unique_id = f.product_unique_id WHERE f.order_id IS NULL"""
)

PREVIEW_STAGING = staging_query(
    """SELECT order_id, order_item_id, payment_sequential, customer_id, order_status, product_id, seller_id, price,
  freight_value, payment_type, payment_value
FROM order_staging ORDER BY order_id NULLS LAST, order_item_id NULLS LAST, payment_sequential NULLS LAST LIMIT 5"""
)

STAGING_NULL_KEYS = staging_query(
    """SELECT 'order_staging' AS table_name, 'order_id' AS key_column, COUNT(*) FILTER (WHERE order_id IS NULL) AS null_rows,
  COUNT(*) AS total_rows FROM order_staging
UNION ALL SELECT 'product_staging', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL), COUNT(*) FROM product_staging
UNION ALL SELECT 'mql_staging', 'mql_id', COUNT(*) FILTER (WHERE mql_id IS NULL), COUNT(*) FROM mql_staging"""
)

RECONCILE_COUNTS = over_warehouse(
    """SELECT * , dim_rows = staged_distinct AS matches FROM (
  SELECT 'dim_order' AS table_name, 'order_id' AS key_column, (SELECT COUNT(*) FROM dim_order) AS dim_rows,
    (SELECT COUNT(DISTINCT order_id) FROM order_staging) AS staged_distinct
  UNION ALL SELECT 'dim_time', 'order_purchase_timestamp', (SELECT COUNT(*) FROM dim_time),
    (SELECT COUNT(DISTINCT order_purchase_timestamp) FROM order_staging)
  UNION ALL SELECT 'dim_customer', 'customer_id', (SELECT COUNT(*) FROM dim_customer),
    (SELECT COUNT(DISTINCT customer_id) FROM order_staging)
  UNION ALL SELECT 'dim_seller', 'seller_id', (SELECT COUNT(*) FROM dim_seller),
    (SELECT COUNT(DISTINCT seller_id) FROM order_staging)
  UNION ALL SELECT 'dim_cate_translation', 'product_category_name', (SELECT COUNT(*) FROM dim_cate_translation),
    (SELECT COUNT(DISTINCT product_category_name) FROM product_staging)
  UNION ALL SELECT 'dim_marketing_qualified_leads', 'mql_id', (SELECT COUNT(*) FROM dim_marketing_qualified_leads),
    (SELECT COUNT(DISTINCT mql_id) FROM mql_staging)) x""",
    fact=False,
)

CHECK_FOREIGN_KEYS_PAIRS = (
    ("fact_order", "order_id", "dim_order", "order_id"),
    ("fact_order", "time_id", "dim_time", "time_id"),
    ("fact_order", "customer_id", "dim_customer", "customer_id"),
    ("fact_order", "customer_location_id", "dim_customer_location", "customer_location_id"),
    ("fact_order", "seller_location_id", "dim_seller_location", "seller_location_id"),
    ("fact_order", "payment_id", "dim_payments", "payment_id"),
    ("fact_order", "product_unique_id", "dim_products", "product_unique_id"),
    ("fact_order", "seller_id", "dim_seller", "seller_id"),
    ("fact_marketing", "mql_id", "dim_marketing_qualified_leads", "mql_id"),
    ("fact_marketing", "seller_id", "dim_seller", "seller_id"),
    ("fact_marketing", "deal_id", "dim_deals", "deal_id"),
    ("fact_cum_order", "time_id", "dim_time", "time_id"),
    ("fact_cum_order", "payment_id", "dim_payments", "payment_id"),
    ("fact_cum_order", "order_id", "dim_order", "order_id"),
)

CHECK_FOREIGN_KEYS = over_warehouse(
    "\nUNION ALL\n".join(
        f"SELECT '{f}' AS fact_table, '{c}' AS fk_column, '{d}' AS dim_table, "
        f"COUNT(*) AS orphan_rows FROM {f} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {dc} FROM {d} WHERE {dc} IS NOT NULL)"
        for f, c, d, dc in CHECK_FOREIGN_KEYS_PAIRS
    ),
    fact_marketing=FACT_MARKETING_BODY,
    fact_cum_order=fact_cum_order_body(False),
)

WAREHOUSE_COUNTS_TABLES = (
    "order_staging",
    "product_staging",
    "mql_staging",
    "temp_order",
    "temp_mql",
    "dim_order",
    "dim_time",
    "dim_payments",
    "dim_customer",
    "dim_customer_location",
    "dim_seller_location",
    "dim_products",
    "dim_cate_translation",
    "dim_seller",
    "dim_deals",
    "dim_marketing_qualified_leads",
    "fact_order",
    "fact_marketing",
    "fact_cum_order",
)

BUILD_WAREHOUSE = over_warehouse(
    "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in WAREHOUSE_COUNTS_TABLES),
    fact_marketing=FACT_MARKETING_BODY,
    fact_cum_order=fact_cum_order_body(False),
)
