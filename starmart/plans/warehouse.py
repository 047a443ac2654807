"""The marketplace star schema: eleven dimensions and three facts over the staging tables.

``Warehouse`` holds lazily built DataFrames for every table. Dimensions with surrogate keys are
numbered once and stored (see ``operators.keys``), so every fact that looks them up sees
the same keys. ``build_warehouse`` runs every integrity check as one action and writes the
tables to a fresh folder only when all of them pass.

The facts come in two forms. The default form matches the time dimension on all five order
timestamps and products on their current version. The literal form (``*_literal``) reproduces
the as-written warehouse: time is matched on the purchase instant alone, so orders bought at the
same instant multiply, every product version is matched, and each won lead repeats once per
staged order row of its seller.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns, calendar_names
from starmart.functions.compact import pack_ids, unpack_ids
from starmart.functions.money import exact_mean
from starmart.operators import quality
from starmart.operators.dimensions import keyed_dimension, members
from starmart.operators.lookups import lookup
from starmart.operators.scd import VersionSpec, first_versions
from starmart.plans import staging
from starmart.sources.files import read_sources, read_table, write_table
from starmart.sources.schemas import (
    CUSTOMER_PLACE,
    HISTORY_COLUMNS,
    ORDER_TIMESTAMPS,
    PAYMENT_ATTRIBUTES,
    PRODUCT_STAGING_COLUMNS,
    SELLER_PLACE,
    text_limit,
)
from starmart.sources.storage import materialise, new_location

WAREHOUSE_SOURCES = staging.ORDER_SOURCES + staging.PRODUCT_SOURCES + staging.LEAD_SOURCES

PRODUCT_VERSIONS = VersionSpec(
    natural_key="product_id",
    attributes=tuple(c for c in PRODUCT_STAGING_COLUMNS if c != "product_id"),
    surrogate_key="product_unique_id",
)

# Number of a staged order row, by which the keys looked up for it come back to it.
ROW = "_row"

FACT_MEASURES = ("product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")
FACT_ORDER_COLUMNS = [
    "order_id",
    "time_id",
    "customer_id",
    "customer_location_id",
    "seller_id",
    "seller_location_id",
    "payment_id",
    "product_unique_id",
    "order_item_id",
    "shipping_limit_date",
    "order_status",
    *PAYMENT_ATTRIBUTES,
    "price",
    "freight_value",
    *FACT_MEASURES,
]
FACT_MARKETING_COLUMNS = [
    "mql_id",
    "seller_id",
    "deal_id",
    "business_segment",
    "lead_type",
    "first_contact_date",
    "won_date",
    "lead_behaviour_profile",
    "business_type",
    "declared_monthly_revenue",
]
DIM_TIME_COLUMNS = [
    "time_id",
    "order_purchase_timestamp",
    *calendar_names("order_purchase"),
    *ORDER_TIMESTAMPS[1:],
]

# Natural primary keys of the dimensions that have one.
NATURAL_KEYS = {
    "dim_order": "order_id",
    "dim_customer": "customer_id",
    "dim_cate_translation": "product_category_name",
    "dim_seller": "seller_id",
    "dim_marketing_qualified_leads": "mql_id",
}

# (fact, column, dimension, dimension column) for every foreign key of the warehouse.
FOREIGN_KEYS = (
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

TABLE_ORDER = (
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


class Warehouse:
    """Every warehouse table as a lazily built DataFrame over one set of sources."""

    def __init__(
        self,
        sources: Mapping[str, DataFrame],
        as_of: dt.date | str | None = None,
        keep_facts: bool = False,
    ):
        """``keep_facts`` materialises the facts once, for builds that check and then write them."""
        self.src = dict(sources)
        self.as_of = as_of
        self.keep_facts = keep_facts

    @classmethod
    def from_path(
        cls, spark: SparkSession, root: str, as_of: dt.date | str | None = None, keep_facts: bool = False
    ) -> "Warehouse":
        return cls(read_sources(spark, root, WAREHOUSE_SOURCES), as_of, keep_facts)

    def _fact(self, df: DataFrame) -> DataFrame:
        return materialise(df) if self.keep_facts else df

    # ------------------------------------------------------------ staging
    # Staging tables feed every dimension and fact, so each is computed once and kept, as the
    # stored staging tables of a warehouse are; lineage stops there.

    def _stage_orders(self) -> DataFrame:
        return staging.stage_orders(self.src)

    @cached_property
    def numbered_orders(self) -> DataFrame:
        """Order staging with a number for each row."""
        return materialise(self._stage_orders().withColumn(ROW, F.monotonically_increasing_id()))

    @cached_property
    def order_staging(self) -> DataFrame:
        return self.numbered_orders.drop(ROW)

    @cached_property
    def product_staging(self) -> DataFrame:
        return materialise(staging.stage_products(self.src))

    @cached_property
    def mql_staging(self) -> DataFrame:
        return materialise(staging.stage_leads(self.src))

    def _enriched(self, *columns: str) -> DataFrame:
        """``columns`` of the enriched order rows, their numbers among them. A plan, so that no other column moves.

        Identifiers other than the product's are packed.
        """
        rows = pack_ids(self.numbered_orders, but=["product_id"])
        return staging.enrich_order_products(rows, self.known("product_staging")).select(*columns)

    @cached_property
    def temp_order(self) -> DataFrame:
        return unpack_ids(self._enriched(*staging.TEMP_ORDER_COLUMNS))

    @cached_property
    def temp_mql(self) -> DataFrame:
        return staging.enrich_won_leads(self.mql_staging, self.order_staging)

    # ------------------------------------------------------------ dimensions

    def known(self, name: str) -> DataFrame:
        """The rows of a table that new fact rows may refer to; ``Increment`` adds the stored ones."""
        return self.table(name)

    def _members(self, name: str, staged: DataFrame, columns: list[str]) -> DataFrame:
        return members(staged, columns)

    def _keyed(self, name: str, staged: DataFrame, columns: list[str], key: str) -> DataFrame:
        return keyed_dimension(staged, columns, key)

    @cached_property
    def dim_order(self) -> DataFrame:
        return self._members("dim_order", self.order_staging, ["order_id", "order_status"]).select(
            "order_id", F.lit(None).cast("double").alias("order_item_id"), "order_status"
        )

    @cached_property
    def dim_time(self) -> DataFrame:
        keyed = self._keyed("dim_time", self.order_staging, list(ORDER_TIMESTAMPS), "time_id")
        return keyed.withColumns(calendar_columns("order_purchase_timestamp", "order_purchase")).select(
            *DIM_TIME_COLUMNS
        )

    @cached_property
    def dim_payments(self) -> DataFrame:
        return self._keyed("dim_payments", self.order_staging, list(PAYMENT_ATTRIBUTES), "payment_id")

    @cached_property
    def dim_customer(self) -> DataFrame:
        cols = ["customer_id", "customer_unique_id", *CUSTOMER_PLACE]
        return self._members("dim_customer", self.order_staging, cols).withColumns(
            {"previous_city": F.lit("Unknown"), "present_city": F.lit("Unknown")}
        )

    @cached_property
    def dim_customer_location(self) -> DataFrame:
        return self._keyed("dim_customer_location", self.order_staging, list(CUSTOMER_PLACE), "customer_location_id")

    @cached_property
    def dim_seller_location(self) -> DataFrame:
        return self._keyed("dim_seller_location", self.order_staging, list(SELLER_PLACE), "seller_location_id")

    @cached_property
    def dim_products(self) -> DataFrame:
        return first_versions(members(self.product_staging, PRODUCT_STAGING_COLUMNS), PRODUCT_VERSIONS, self.as_of)

    @cached_property
    def dim_cate_translation(self) -> DataFrame:
        columns = ["product_category_name", "product_category_name_english"]
        return self._members("dim_cate_translation", self.product_staging, columns)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return self._members("dim_seller", self.order_staging, ["seller_id", *SELLER_PLACE])

    @cached_property
    def dim_deals(self) -> DataFrame:
        return self._keyed("dim_deals", self.mql_staging, ["sdr_id", "sr_id"], "deal_id")

    @cached_property
    def dim_marketing_qualified_leads(self) -> DataFrame:
        columns = ["mql_id", "first_contact_date", "landing_page_id", "origin"]
        return self._members("dim_marketing_qualified_leads", self.mql_staging, columns)

    # ------------------------------------------------------------ facts

    # Most dimensions are nearly as large as the order rows, so a lookup makes both sides move. Only a row's
    # number and the attributes looked up do so; the keys found then meet the whole row once, by its number.

    def _find_row_keys(self, literal: bool) -> DataFrame:
        """Time and payment keys of the staged order rows, by row number."""
        moments = ["order_purchase_timestamp"] if literal else list(ORDER_TIMESTAMPS)
        payment = list(PAYMENT_ATTRIBUTES)
        rows = self.numbered_orders
        times = lookup(rows.select(ROW, *moments), self.known("dim_time"), moments, ["time_id"], null_safe=not literal)
        payments = lookup(rows.select(ROW, *payment), self.known("dim_payments"), payment, ["payment_id"])
        return self._fact(times.select(ROW, "time_id").join(payments.select(ROW, "payment_id"), ROW))

    @cached_property
    def _row_keys(self) -> DataFrame:
        return self._find_row_keys(literal=False)

    @cached_property
    def _row_keys_literal(self) -> DataFrame:
        return self._find_row_keys(literal=True)

    @staticmethod
    def _sellable(products: DataFrame, literal: bool) -> DataFrame:
        """Product versions that sales refer to, with the measures the fact takes from them."""
        if not literal:
            products = products.where(F.col("current_flag") == "Y")
        return products.select("product_id", "product_unique_id", *[F.col(m).alias(f"_p_{m}") for m in FACT_MEASURES])

    def sold_products(self, literal: bool = False, *columns: str) -> DataFrame:
        """Row number, product_id, version and measures of each sale's product, with further ``columns`` of the row."""
        measures = [f"_p_{m}" for m in FACT_MEASURES]
        products = self._sellable(self.known("dim_products"), literal)
        return lookup(self._enriched(ROW, "product_id", *columns), products, ["product_id"], ["product_unique_id", *measures])

    def sales(self, sold: DataFrame, literal: bool = False, further: Sequence[str] = ()) -> DataFrame:
        """Fact rows of the staged order rows; ``sold`` has each one's product version and measures by row number.

        Columns in ``further``, of the staged rows or of ``sold``, follow those of the fact.
        """
        rows = pack_ids(self.numbered_orders)
        rows = lookup(rows, self.known("dim_customer_location"), list(CUSTOMER_PLACE), ["customer_location_id"])
        rows = lookup(rows, self.known("dim_seller_location"), list(SELLER_PLACE), ["seller_location_id"])
        rows = rows.join(self._row_keys_literal if literal else self._row_keys, ROW).join(sold.drop("product_id"), ROW)
        columns = [F.col(f"_p_{c}").alias(c) if c in FACT_MEASURES else F.col(c) for c in FACT_ORDER_COLUMNS]
        return self._fact(unpack_ids(rows.select(*columns, *further)))

    def _fact_order(self, literal: bool) -> DataFrame:
        sold = self.sales(self.sold_products(literal), literal)
        # Only distinct products meet here, however often the popular ones were sold.
        products = self._sellable(self.dim_products, literal)
        unsold = products.join(sold.select("product_unique_id").distinct(), "product_unique_id", "left_anti").select(
            *[
                F.col("product_unique_id")
                if c == "product_unique_id"
                else F.col(f"_p_{c}").alias(c)
                if c in FACT_MEASURES
                else F.lit(None).cast(sold.schema[c].dataType).alias(c)
                for c in FACT_ORDER_COLUMNS
            ]
        )
        return sold.unionByName(unsold)

    @cached_property
    def fact_order(self) -> DataFrame:
        return self._fact_order(literal=False)

    @cached_property
    def fact_order_literal(self) -> DataFrame:
        return self._fact_order(literal=True)

    def _fact_cum_order(self, literal: bool) -> DataFrame:
        return unpack_ids(
            self._enriched(ROW, "order_id", "freight_value", "payment_value", "price")
            .join(self._row_keys_literal if literal else self._row_keys, ROW)
            .groupBy("time_id", "payment_id", "order_id")
            .agg(
                exact_mean("freight_value").alias("avg_freight_value"),
                exact_mean("payment_value").alias("avg_payment_value"),
                exact_mean("price").alias("avg_price"),
            )
        )

    @cached_property
    def fact_cum_order(self) -> DataFrame:
        return self._fact(self._fact_cum_order(literal=False))

    @cached_property
    def fact_cum_order_literal(self) -> DataFrame:
        return self._fact(self._fact_cum_order(literal=True))

    @cached_property
    def staged_sellers(self) -> DataFrame:
        return self.order_staging.select("seller_id").distinct()

    @cached_property
    def fact_marketing(self) -> DataFrame:
        """One row per won lead whose seller has staged orders; order counts do not multiply it."""
        leads = self.mql_staging.join(self.staged_sellers, "seller_id", "left_semi")
        return self._fact(lookup(leads, self.dim_deals, ["sdr_id", "sr_id"], ["deal_id"]).select(*FACT_MARKETING_COLUMNS))

    @cached_property
    def fact_marketing_literal(self) -> DataFrame:
        """Each won lead once per staged order row of its seller, keyed before the rows are expanded."""
        slices = staging.won_lead_slices(self.mql_staging, self.order_staging)
        keyed = lookup(slices, self.dim_deals, ["sdr_id", "sr_id"], ["deal_id"])
        return staging.expand(keyed, FACT_MARKETING_COLUMNS)

    # ------------------------------------------------------------ checks

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_ORDER}

    def primary_key_findings(self) -> list[DataFrame]:
        return [quality.key_violations(self.table(t), t, [k]) for t, k in NATURAL_KEYS.items()]

    def length_findings(self) -> list[DataFrame]:
        """Staged text longer than its declared limit (ids 300 characters, other text 100)."""
        found = []
        for name in ("order_staging", "product_staging", "mql_staging"):
            df = self.table(name)
            text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
            found.append(quality.rule_violations(df, name, {c: text_limit(c) for c in text}))
        return found

    def required_findings(self) -> list[DataFrame]:
        """NULLs in the required history columns of the product dimension."""
        return [quality.rule_violations(self.dim_products, "dim_products", required=HISTORY_COLUMNS[:3])]

    def rule_findings(self) -> list[DataFrame]:
        return self.length_findings() + self.required_findings()

    def foreign_key_findings(self) -> list[DataFrame]:
        return [
            quality.foreign_key_violations(self.table(f), f, c, self.table(d), dc) for f, c, d, dc in FOREIGN_KEYS
        ]

    def foreign_key_report(self) -> DataFrame:
        """Orphan fact rows per foreign key (NULL values pass); all zero for a correct build."""
        return quality.union_all(
            [
                quality.orphans(self.table(f), c, self.table(d), dc).select(
                    F.lit(f).alias("fact_table"), F.lit(c).alias("fk_column"), F.lit(d).alias("dim_table"), "orphan_rows"
                )
                for f, c, d, dc in FOREIGN_KEYS
            ]
        )


# Written last by ``build_warehouse``: table names and row counts. A folder without it is unfinished.
CONTENTS = "contents"
# One row per table that a later load extended. A load counts once its rows are in this log.
LOADS = "loads"
LOAD_SCHEMA = "load_number int, table_name string, folder string, row_count long"
# What a load takes back from earlier loads: a table of keys and the load's number, by name. Rows are
# hidden when read and never rewritten.
REPLACED_ORDERS = "replaced_orders"
UNUSED_TIMES = "unused_times"
SOLD_SINCE = "sold_since"
TAKEN_BACK = {
    "order_staging": (REPLACED_ORDERS, "order_id"),
    "temp_order": (REPLACED_ORDERS, "order_id"),
    "dim_order": (REPLACED_ORDERS, "order_id"),
    "fact_order": (REPLACED_ORDERS, "order_id"),
    "fact_cum_order": (REPLACED_ORDERS, "order_id"),
    "dim_time": (UNUSED_TIMES, "time_id"),
}


def without(rows: DataFrame, taken_back: DataFrame, key: str) -> DataFrame:
    """``rows`` less those of earlier loads whose ``key`` a later load took back."""
    taken = taken_back.select(F.col(key).alias("_taken"), F.col("load_number").alias("_by"))
    return rows.join(taken, (F.col(key) == F.col("_taken")) & (F.col("load_number") < F.col("_by")), "left_anti")


class StoredWarehouse:
    """The tables that ``build_warehouse`` wrote, by the names ``Warehouse`` gives them; reports take either.

    A table's rows lie in the folder of the build and in one folder for each load that extended it.
    """

    def __init__(self, spark: SparkSession, path: str):
        try:
            self.contents = read_table(spark, f"{path}/{CONTENTS}")
        except AnalysisException as error:
            raise ValueError(f"{path} holds no finished warehouse") from error
        self.spark, self.path = spark, path
        try:
            # One row per load and table.
            self.loads = spark.read.schema(LOAD_SCHEMA).parquet(f"{path}/{LOADS}").orderBy("load_number").collect()
        except AnalysisException:
            self.loads = []

    @property
    def last_load(self) -> int:
        """Number of the latest load; the build itself is load 1."""
        return max((entry.load_number for entry in self.loads), default=1)

    def _added(self, name: str) -> list[str]:
        return [f"{self.path}/{entry.folder}/{name}" for entry in self.loads if entry.table_name == name]

    def table(self, name: str, load_number: bool = False) -> DataFrame:
        """The rows of a table. With ``load_number`` a column of that name tells which load added them."""
        rows = self.spark.read.parquet(f"{self.path}/{name}", *self._added(name))
        columns = rows.columns
        folder = F.regexp_extract("_metadata.file_path", rf"/load-(\d+)-[0-9a-f]+/{name}/[^/]*$", 1)
        numbered = rows.withColumn("load_number", F.coalesce(F.nullif(folder, F.lit("")), F.lit("1")).cast("int"))
        kind, key = TAKEN_BACK.get(name, (None, None))
        taken_back = self._added(kind)
        sold_since = self._added(SOLD_SINCE) if name == "fact_order" else []
        if taken_back:
            numbered = without(numbered, self.spark.read.parquet(*taken_back), key)
        if sold_since:
            sold, never_sold = (numbered.where(c) for c in ("order_id IS NOT NULL", "order_id IS NULL"))
            numbered = sold.unionByName(without(never_sold, self.spark.read.parquet(*sold_since), "product_unique_id"))
        if load_number:
            return numbered
        return numbered.select(*columns) if taken_back or sold_since else rows

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_ORDER:
            raise AttributeError(f"a stored warehouse has no table {name}")
        return self.table(name)


def store(spark: SparkSession, df: DataFrame, name: str, checks: list[DataFrame] | None = None) -> DataFrame:
    """Check, then write ``df`` to a new folder and return the stored table."""
    if checks:
        quality.enforce(checks)
    path = new_location(spark, name)
    write_table(df, path)
    return read_table(spark, path)


def build_warehouse(w: Warehouse, spark: SparkSession, out_dir: str | None = None) -> DataFrame:
    """Check every table, then write all nineteen under ``out_dir`` and report their sizes.

    Primary keys, required columns and foreign keys are checked in one action before anything
    is written; a violation raises ``IntegrityError``. Over-long text is reported by
    ``length_findings`` but does not block the load, since raw city names exceed the declared
    100 characters. The tables go to a new folder, so an interrupted run never damages an
    earlier build, and surrogate keys are deterministic, so a rerun gives the same tables.
    ``StoredWarehouse`` opens the folder, once the report is stored there as well.
    """
    quality.enforce(w.primary_key_findings() + w.required_findings() + w.foreign_key_findings())
    out = out_dir or new_location(spark, "warehouse")
    counts = []
    for name, df in w.tables().items():
        path = f"{out}/{name}"
        write_table(df, path)
        counts.append(
            read_table(spark, path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    write_table(quality.union_all(counts), f"{out}/{CONTENTS}")
    return read_table(spark, f"{out}/{CONTENTS}")
