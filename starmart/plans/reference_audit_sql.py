"""Reference SQL for the source audits (DuckDB, over views named like the raw tables)."""

from __future__ import annotations

from starmart.plans.audits import CATEGORICAL_COLUMNS, SOURCE_KEYS, SOURCE_REFERENCES
from starmart.plans.reference_sql import over_warehouse
from starmart.sources.schemas import SOURCE_ORDER, SOURCES, STAGING as STAGING_SCHEMAS, text_limit


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


PROFILE_SHAPE = _union(
    [f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, {len(SOURCES[t].fields)} AS column_count FROM {t}" for t in SOURCE_ORDER]
)


def _missing(t: str, field) -> str:
    test = f'"{field.name}" IS NULL'
    if field.dataType.simpleString() == "double":
        test += f' OR isnan("{field.name}")'
    return f"SELECT '{t}' AS table_name, '{field.name}' AS column_name, COUNT(*) FILTER (WHERE {test}) AS missing_rows FROM {t}"


PROFILE_NULLS = _union([_missing(t, f) for t in SOURCE_ORDER for f in SOURCES[t].fields])

PROFILE_VALUE_COUNTS = (
    "SELECT * FROM (\n"
    + _union(
        [
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, COUNT(*) AS row_count "
            f"FROM {t} GROUP BY 3"
            for t, c in CATEGORICAL_COLUMNS
        ]
    )
    + "\n) x ORDER BY table_name, column_name, row_count DESC, value NULLS LAST"
)


def _key_summary(t: str, keys: tuple[str, ...]) -> str:
    cols = ", ".join(keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""SELECT '{t}' AS table_name, '{",".join(keys)}' AS key_columns,
  COALESCE(SUM(n) FILTER (WHERE {any_null}), 0) AS null_key_rows,
  COUNT(*) FILTER (WHERE NOT ({any_null}) AND n > 1) AS duplicate_keys,
  COALESCE(SUM(n - 1) FILTER (WHERE NOT ({any_null}) AND n > 1), 0) AS surplus_rows
FROM (SELECT {cols}, COUNT(*) AS n FROM {t} GROUP BY ALL) g"""


CHECK_PRIMARY_KEYS = _union([_key_summary(t, k) for t, k in SOURCE_KEYS])

SOURCE_ORPHAN_AUDIT = _union(
    [
        f"""SELECT '{child}' AS child_table, '{c}' AS child_column, '{parent}' AS parent_table,
  COUNT(*) AS orphan_rows, COUNT(DISTINCT {c}) AS orphan_values
FROM {child} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {parent} WHERE {c} IS NOT NULL)"""
        for child, c, parent in SOURCE_REFERENCES
    ]
)


def _merge(name: str, left: str, right: str, key: str, null_safe: bool = False) -> str:
    eq = f"l.{key} IS NOT DISTINCT FROM r.{key}" if null_safe else f"l.{key} = r.{key}"
    return f"""SELECT '{name}' AS merge_name, 'both' AS side, (SELECT COUNT(*) FROM {left} l JOIN {right} r ON {eq}) AS row_count
UNION ALL SELECT '{name}', 'left_only', (SELECT COUNT(*) FROM {left} l WHERE NOT EXISTS (SELECT 1 FROM {right} r WHERE {eq}))
UNION ALL SELECT '{name}', 'right_only', (SELECT COUNT(*) FROM {right} r WHERE NOT EXISTS (SELECT 1 FROM {left} l WHERE {eq}))"""


MERGE_MATCH_COUNTS = f"""WITH oi AS (SELECT o.order_id, o.customer_id, i.seller_id FROM shop_orders o JOIN order_lines i ON i.order_id = o.order_id),
ic AS (SELECT oi.* FROM oi JOIN buyers b ON b.customer_id = oi.customer_id),
cs AS (SELECT ic.* FROM ic JOIN merchants m ON m.seller_id = ic.seller_id)
{_union([
    _merge("orders_items", "shop_orders", "order_lines", "order_id"),
    _merge("items_customers", "oi", "buyers", "customer_id"),
    _merge("customers_sellers", "ic", "merchants", "seller_id"),
    _merge("sellers_payments", "cs", "order_payments", "order_id"),
    _merge("products_categories", "catalog_products", "category_names", "product_category_name", True),
    _merge("leads_deals", "mql_leads", "closed_deals", "mql_id"),
])}"""


def _length_rules() -> list[str]:
    parts = []
    for table, schema in STAGING_SCHEMAS.items():
        for field in schema.fields:
            if field.dataType.simpleString() == "string":
                parts.append(
                    f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, 'too_long' AS rule, "
                    f"COUNT(*) FILTER (WHERE length({field.name}) > {text_limit(field.name)}) AS violating_rows FROM {table}"
                )
    return parts


_REQUIRED = [
    f"SELECT 'dim_products', '{c}', 'null', COUNT(*) FILTER (WHERE {c} IS NULL) FROM dim_products"
    for c in ("current_flag", "rowstartdate", "rowenddate")
]

CHECK_COLUMN_RULES = over_warehouse(
    "SELECT * FROM (\n" + _union(_length_rules() + _REQUIRED) + "\n) x WHERE violating_rows > 0", fact=False
)
