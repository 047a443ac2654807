"""Reference SQL for product and customer history (DuckDB, over views named like the raw tables).

The type 2 reference replays the whole feed at once: distinct changes (largest change_id per
identity), minus those already a version, numbered after the first load's keys in (product,
date, sequence) order; then every product's versions are re-windowed.
"""

from __future__ import annotations

from starmart.plans.reference_sql import PRODUCT_COLUMNS, over_warehouse

ATTRS = ", ".join(PRODUCT_COLUMNS[1:])
ALL_COLS = f"product_unique_id, product_id, {ATTRS}, current_flag, rowstartdate, rowenddate, change_seq"

PRODUCT_HISTORY = f"""SELECT {ALL_COLS} FROM (
  SELECT v.*, CASE WHEN lead(rowstartdate) OVER w IS NULL THEN 'Y' ELSE 'N' END AS current_flag,
    COALESCE(lead(rowstartdate) OVER w, DATE '9999-12-31') AS rowenddate
  FROM (
    SELECT product_unique_id, product_id, {ATTRS}, rowstartdate, change_seq FROM dim_products
    UNION ALL
    SELECT CAST((SELECT MAX(product_unique_id) FROM dim_products)
             + row_number() OVER (ORDER BY product_id NULLS LAST, change_date, change_seq) AS BIGINT),
      product_id, {ATTRS}, change_date, change_seq
    FROM (
      SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, change_date, change_seq ORDER BY change_id DESC) AS rn
        FROM product_changes) c
      WHERE rn = 1 AND NOT EXISTS (
        SELECT 1 FROM dim_products d
        WHERE d.product_id = c.product_id AND d.rowstartdate = c.change_date AND d.change_seq = c.change_seq)
    ) n
  ) v
  WINDOW w AS (PARTITION BY product_id ORDER BY rowstartdate, change_seq)
) h"""


def over_history(body: str) -> str:
    return over_warehouse(body, fact=False, product_history=PRODUCT_HISTORY)


SCD2_APPLY_CHANGES = over_history("SELECT * FROM product_history")

SCD_HISTORY_LOOKUP = over_history(
    """SELECT product_id, rowstartdate, change_seq, rowenddate, current_flag, product_description_lenght,
  product_weight_g, product_category_name_english
FROM product_history
WHERE product_id IN (SELECT product_id FROM product_changes GROUP BY product_id HAVING COUNT(*) >= 3)
ORDER BY product_id, rowstartdate, change_seq"""
)

PRODUCT_VERSION_AS_OF = over_history(
    """SELECT product_id, rowstartdate, change_seq, product_category_name, product_description_lenght,
  product_weight_g, product_category_name_english
FROM product_history WHERE rowstartdate <= DATE '2024-03-31' AND DATE '2024-03-31' < rowenddate"""
)

SCD2_REPLACE_VERSION = over_warehouse(
    f"""SELECT product_unique_id, product_id, {ATTRS},
  CASE WHEN product_id = p THEN 'N' ELSE current_flag END AS current_flag, rowstartdate,
  CASE WHEN product_id = p THEN DATE '2024-02-01' ELSE rowenddate END AS rowenddate, change_seq
FROM dim_products, (SELECT MIN(product_id) AS p FROM dim_products) m
UNION ALL
SELECT (SELECT MAX(product_unique_id) FROM dim_products) + 1, product_id, product_category_name, product_name_lenght,
  product_description_lenght + 1, product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
  product_width_cm, product_category_name_english, 'Y', DATE '2024-02-01', DATE '9999-12-31', CAST(1 AS BIGINT)
FROM dim_products WHERE product_id = (SELECT MIN(product_id) FROM dim_products)""",
    fact=False,
)

SCD3_APPLY_CHANGES = over_warehouse(
    """SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
  CASE WHEN w.customer_id IS NOT NULL THEN c.customer_city ELSE c.previous_city END AS previous_city,
  CASE WHEN w.customer_id IS NOT NULL THEN w.customer_city ELSE c.present_city END AS present_city
FROM dim_customer c LEFT JOIN (
  SELECT * FROM (
    SELECT customer_id, customer_city,
      row_number() OVER (PARTITION BY customer_id ORDER BY change_date DESC, change_seq DESC, change_id DESC) AS rn
    FROM customer_moves) m WHERE rn = 1) w ON w.customer_id = c.customer_id""",
    fact=False,
)


def _replays(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, change_id, 'replay' AS reason, COUNT(*) AS rejected_rows FROM (
  SELECT change_id, row_number() OVER (PARTITION BY {key}, change_date, change_seq ORDER BY change_id DESC) AS rn
  FROM {table}) r WHERE rn > 1 GROUP BY change_id"""


CHANGE_FEED_REJECTS = over_warehouse(
    f"""{_replays("product_changes", "product_id")}
UNION ALL
{_replays("customer_moves", "customer_id")}
UNION ALL
SELECT 'customer_moves', change_id, 'unknown_key', COUNT(*) FROM customer_moves
WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer) GROUP BY change_id""",
    fact=False,
)

PLACE = "customer_zip_code_prefix, customer_city, customer_state"
PLACE_ORDER = "customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST"

_FIRST_BATCH = f"""SELECT CAST(row_number() OVER (ORDER BY {PLACE_ORDER}) AS BIGINT) AS customer_location_id, {PLACE}
FROM (SELECT DISTINCT {PLACE} FROM order_staging WHERE order_purchase_timestamp < TIMESTAMP '2023-01-01') b"""
_ADDED = f"""SELECT CAST((SELECT COUNT(*) FROM first_batch) + row_number() OVER (ORDER BY {PLACE_ORDER}) AS BIGINT)
  AS customer_location_id, {PLACE}
FROM (SELECT DISTINCT {PLACE} FROM order_staging s WHERE NOT EXISTS (
  SELECT 1 FROM first_batch f WHERE f.customer_zip_code_prefix IS NOT DISTINCT FROM s.customer_zip_code_prefix
    AND f.customer_city IS NOT DISTINCT FROM s.customer_city
    AND f.customer_state IS NOT DISTINCT FROM s.customer_state)) n"""

DIMENSION_INCREMENTAL_APPEND = over_warehouse(
    "SELECT *, true AS first_batch FROM first_batch UNION ALL SELECT *, false FROM added",
    fact=False,
    first_batch=_FIRST_BATCH,
    added=_ADDED,
)
