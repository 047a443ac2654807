"""Reference SQL for the reports on delivered lines, returning customers, payments and catalogue loads."""

from __future__ import annotations

from starmart.plans.reference_history_sql import PRODUCT_HISTORY, SCD2_APPLY_CHANGES, over_history
from starmart.plans.reference_sql import FACT_MARKETING_BODY, PRODUCT_COLUMNS, money_sum, over_warehouse, staging_query

DELIVERED_LINES = """SELECT DISTINCT f.order_id, f.order_item_id, f.seller_id, f.price, f.customer_id, f.customer_location_id,
  f.seller_location_id, f.product_unique_id, t.order_purchase_timestamp, t.order_purchase_year, t.order_purchase_month
FROM fact_order f JOIN dim_time t ON t.time_id = f.time_id
WHERE f.order_status = 'delivered' AND t.order_delivered_customer_date IS NOT NULL"""

WON_LEAD_SALES = over_warehouse(
    f"""SELECT m.mql_id, m.seller_id, q.origin, m.won_date, MIN(l.order_purchase_timestamp) AS first_sale,
  COUNT(l.order_id) AS items, COALESCE({money_sum("l.price")}, 0.0) AS item_revenue
FROM marketing m JOIN dim_marketing_qualified_leads q ON q.mql_id = m.mql_id
LEFT JOIN lines l ON l.seller_id = m.seller_id AND l.order_purchase_timestamp >= m.won_date
GROUP BY 1, 2, 3, 4""",
    marketing=FACT_MARKETING_BODY,
    lines=DELIVERED_LINES,
)

DASHBOARD_SALES_CUBE = over_warehouse(
    f"""SELECT order_purchase_year, order_purchase_month, customer_state, product_category_name_english,
  COUNT(*) AS items, {money_sum("price")} AS item_revenue, COUNT(DISTINCT order_id) AS orders,
  COUNT(DISTINCT customer_unique_id) AS customers
FROM lines
JOIN dim_customer_location USING (customer_location_id)
JOIN (SELECT customer_id, customer_unique_id FROM dim_customer) c USING (customer_id)
JOIN dim_products USING (product_unique_id)
GROUP BY CUBE ((order_purchase_year, order_purchase_month), customer_state, product_category_name_english)""",
    lines=DELIVERED_LINES,
)

REVIEW_SCORES_BY_SELLER_STATE = over_warehouse(
    """SELECT seller_state, COUNT(*) AS reviews, AVG(review_score) AS avg_review_score,
  AVG(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_score_share
FROM (SELECT DISTINCT r.review_id, r.order_id, r.review_score, s.seller_state
      FROM lines l JOIN dim_seller_location s ON s.seller_location_id = l.seller_location_id
      JOIN order_reviews r ON r.order_id = l.order_id) x
GROUP BY 1""",
    lines=DELIVERED_LINES,
)

CUSTOMER_RETURN_COHORTS = staging_query(
    """SELECT CAST(year(first) AS INTEGER) AS cohort_year, CAST(month(first) AS INTEGER) AS cohort_month,
  CAST(datediff('month', first, bought) AS INTEGER) AS months_since,
  COUNT(DISTINCT customer_unique_id) AS customers, COUNT(DISTINCT order_id) AS orders
FROM (SELECT customer_unique_id, order_id, order_purchase_timestamp AS bought,
        MIN(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS first
      FROM order_staging) o
GROUP BY 1, 2, 3"""
)

ORDER_PAYMENT_RECONCILIATION = """SELECT order_id, o.order_status, CAST(items AS DOUBLE) AS items_total, CAST(paid AS DOUBLE) AS paid_total,
  CAST(paid - items AS DOUBLE) AS difference
FROM (
  SELECT order_id, COALESCE(i.total, 0) AS items, COALESCE(p.total, 0) AS paid
  FROM (SELECT order_id, SUM(CAST(price AS DECIMAL(18,6)) + CAST(freight_value AS DECIMAL(18,6))) AS total
        FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_lines) l GROUP BY 1) i
  FULL JOIN (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,6))) AS total
        FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) y GROUP BY 1) p
  USING (order_id)) t
LEFT JOIN shop_orders o USING (order_id)
WHERE ABS(paid - items) >= 0.005"""

_ATTRIBUTES = ", ".join(PRODUCT_COLUMNS)

# The extract is the current state after all changes, loaded into the first build on 2024-07-01.
SCD2_APPLY_FULL_EXTRACT = over_history(
    f""", extract AS (SELECT {_ATTRIBUTES} FROM product_history WHERE current_flag = 'Y'),
different AS (
  SELECT {_ATTRIBUTES} FROM extract EXCEPT SELECT {_ATTRIBUTES} FROM dim_products)
SELECT product_unique_id, {_ATTRIBUTES},
  CASE WHEN product_id IN (SELECT product_id FROM different) THEN 'N' ELSE 'Y' END AS current_flag, rowstartdate,
  CASE WHEN product_id IN (SELECT product_id FROM different) THEN DATE '2024-07-01' ELSE rowenddate END AS rowenddate, change_seq
FROM dim_products
UNION ALL
SELECT (SELECT MAX(product_unique_id) FROM dim_products) + row_number() OVER (ORDER BY product_id), {_ATTRIBUTES},
  'Y', DATE '2024-07-01', DATE '9999-12-31', 1
FROM different"""
)

# Changes whose id ends in 0 had an unreadable date in the file, those ending in 1 none.
SCD2_LOAD_CHANGE_FILE = SCD2_APPLY_CHANGES.replace(
    "FROM product_changes)", "FROM product_changes WHERE change_id % 10 > 1)"
)

# The history is moved back by 730 days, so that its changes fall among the purchases.
FACT_ORDER_PRODUCT_VERSIONS = over_warehouse(
    """, moved AS (
  SELECT * REPLACE (rowstartdate - 730 AS rowstartdate,
    CASE WHEN rowenddate = DATE '9999-12-31' THEN rowenddate ELSE rowenddate - 730 END AS rowenddate)
  FROM product_history),
lasting AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY product_id ORDER BY rowstartdate, change_seq) = 1
    THEN DATE '0001-01-01' ELSE rowstartdate END AS valid_from
  FROM moved WHERE rowstartdate < rowenddate)
SELECT f.* REPLACE (v.product_unique_id AS product_unique_id, v.product_photos_qty AS product_photos_qty,
    v.product_weight_g AS product_weight_g, v.product_length_cm AS product_length_cm,
    v.product_height_cm AS product_height_cm, v.product_width_cm AS product_width_cm),
  v.product_id, v.rowstartdate, v.change_seq
FROM fact_order f
JOIN dim_products d ON d.product_unique_id = f.product_unique_id
JOIN dim_time t ON t.time_id = f.time_id
JOIN lasting v ON v.product_id = d.product_id AND v.valid_from <= CAST(t.order_purchase_timestamp AS DATE)
  AND CAST(t.order_purchase_timestamp AS DATE) < v.rowenddate
UNION ALL BY NAME
SELECT product_unique_id, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
  product_id, rowstartdate, change_seq
FROM moved WHERE current_flag = 'Y' AND product_id NOT IN (
  SELECT d.product_id FROM fact_order f JOIN dim_products d USING (product_unique_id) WHERE f.order_id IS NOT NULL)""",
    product_history=PRODUCT_HISTORY,
)

PRODUCTS_BOUGHT_TOGETHER = staging_query(
    """, held AS (SELECT DISTINCT order_id, product_id FROM order_staging),
counts AS (SELECT product_id, COUNT(*) AS orders FROM held GROUP BY 1)
SELECT a.product_id, b.product_id AS other_product_id, COUNT(*) AS orders_together,
  COUNT(*) / MAX(p.orders) AS confidence,
  COUNT(*) / MAX(p.orders) / (MAX(q.orders) / (SELECT COUNT(DISTINCT order_id) FROM held)) AS lift
FROM held a JOIN held b ON b.order_id = a.order_id AND b.product_id <> a.product_id
JOIN counts p ON p.product_id = a.product_id JOIN counts q ON q.product_id = b.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 2"""
)
