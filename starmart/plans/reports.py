"""Business reports over the warehouse, and the same answers computed straight from the sources.

Both business questions aggregate one set of rows, the *delivered payments*: order fact rows
whose order status is exactly 'delivered' and whose delivery date is known, reduced to distinct
(person, customer, order, city, state, status, delivery date, payment value) tuples. Because
payments are deduplicated by value, two equal payments of one order count once.

Money is summed exactly (see ``functions.money``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import day_name, day_of_week
from starmart.functions.compact import pack_ids, unpack_ids
from starmart.functions.matching import all_present
from starmart.functions.money import exact_mean, exact_sum
from starmart.functions.sketches import approx_distinct
from starmart.plans import staging
from starmart.plans.warehouse import Warehouse
from starmart.sources.schemas import CUSTOMER_PLACE, PAYMENT_ATTRIBUTES, SELLER_PLACE

DELIVERED = "delivered"
DELIVERED_COLUMNS = [
    "customer_unique_id",
    "customer_id",
    "order_id",
    "customer_city",
    "customer_state",
    "order_status",
    "order_delivered_customer_date",
    "payment_value",
]


def _is_delivered() -> F.Column:
    return (F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull()


def delivered_rows(w: Warehouse, literal: bool = False, place: str = "customer", extra: tuple[str, ...] = (), of_payment: tuple[str, ...] = ()) -> DataFrame:
    """Distinct order fact rows with the attributes the reports need, restricted to delivered orders.

    ``place`` chooses where city and state come from: the customer dimension or the customer
    location dimension. ``extra`` adds purchase calendar columns from the time dimension, ``of_payment`` columns of the payment.
    """
    fact = (w.fact_order_literal if literal else w.fact_order).where(F.col("order_id").isNotNull())
    orders = pack_ids(w.dim_order.select("order_id", "order_status").where(F.col("order_status") == DELIVERED))
    times = w.dim_time.select("time_id", "order_delivered_customer_date", *extra).where(
        F.col("order_delivered_customer_date").isNotNull()
    )
    payments = w.dim_payments.select("payment_id", "payment_value", *of_payment)
    customers = pack_ids(w.dim_customer.select("customer_id", "customer_unique_id", *CUSTOMER_PLACE[1:]))
    # The lines of an order repeat its payments: they become one row while the order's rows are together.
    rows = (
        pack_ids(fact.select("order_id", "time_id", "customer_id", "customer_location_id", "payment_id"))
        .join(orders, "order_id")
        .distinct()
        .join(times, "time_id")
        .join(payments, "payment_id")
    )
    if place == "customer":
        rows = rows.join(customers, "customer_id")
    else:
        places = w.dim_customer_location.select("customer_location_id", *CUSTOMER_PLACE[1:])
        rows = rows.join(customers.drop(*CUSTOMER_PLACE[1:]), "customer_id").join(places, "customer_location_id")
    return unpack_ids(rows.select(*DELIVERED_COLUMNS, *extra, *of_payment).distinct())


def delivered_payments(w: Warehouse, literal: bool = False) -> DataFrame:
    """Distinct delivered payment tuples, the common input of both business reports."""
    return delivered_rows(w, literal)


def customer_order_value(delivered: DataFrame) -> DataFrame:
    """Per person and place: delivered payment rows and their mean value, by person.

    The names follow the published report: ``total_orders_by_customers`` counts payment rows and
    ``total_payment_by_customers`` is their mean.
    """
    return (
        delivered.groupBy("customer_unique_id", "customer_city", "customer_state")
        .agg(
            F.count("order_id").alias("total_orders_by_customers"),
            exact_mean("payment_value").alias("total_payment_by_customers"),
        )
        .select(
            "customer_unique_id",
            "total_orders_by_customers",
            "total_payment_by_customers",
            "customer_city",
            "customer_state",
        )
        .orderBy(F.col("customer_unique_id").asc_nulls_last())
    )


def top_cities(delivered: DataFrame, k: int = 5, approx: bool = False) -> DataFrame:
    """The ``k`` (city, state) places with the largest delivered revenue; ties by city, then state."""
    orders = approx_distinct("order_id") if approx else F.count_distinct("order_id")
    return (
        delivered.groupBy("customer_city", "customer_state")
        .agg(orders.cast("long").alias("total_orders"), exact_sum("payment_value").alias("total_customers_payment"))
        .orderBy(
            F.col("total_customers_payment").desc_nulls_last(),
            F.col("customer_city").asc_nulls_last(),
            F.col("customer_state").asc_nulls_last(),
        )
        .limit(k)
    )


def top_cities_by_revenue(w: Warehouse, literal: bool = False, approx: bool = False) -> DataFrame:
    return top_cities(delivered_rows(w, literal, place="location"), approx=approx)


# ---------------------------------------------------------------- straight from the sources


def delivered_from_sources(src: Mapping[str, DataFrame]) -> DataFrame:
    """The delivered payment tuples computed without dimensions or surrogate keys.

    A fact row exists for an order row whose product is staged and whose customer place, seller
    place and payment attributes are all present (the dimension lookups drop a NULL attribute);
    the time lookup always succeeds. The filters are applied to the sources before the joins.
    """
    orders = src["shop_orders"].where(_is_delivered()).select("order_id", "customer_id", "order_status", "order_delivered_customer_date")
    buyers = src["buyers"].where(all_present(CUSTOMER_PLACE)).select("customer_id", "customer_unique_id", *CUSTOMER_PLACE)
    sellers = src["merchants"].where(all_present(SELLER_PLACE)).select("seller_id")
    payments = src["order_payments"].where(all_present(PAYMENT_ATTRIBUTES)).select("order_id", "payment_value")
    products = staging.stage_products(src).select("product_id")
    lines = src["order_lines"].select("order_id", "product_id", "seller_id")
    sold = lines.join(sellers, "seller_id", "left_semi").join(products, "product_id", "left_semi").select("order_id").distinct()
    rows = orders.join(buyers, "customer_id").join(sold, "order_id", "left_semi").join(payments, "order_id")
    return rows.select(*DELIVERED_COLUMNS).distinct()


# ---------------------------------------------------------------- dashboard reports


def monthly_delivered_revenue(w: Warehouse) -> DataFrame:
    extra = ("order_purchase_year", "order_purchase_month")
    rows = delivered_rows(w, extra=extra)
    return rows.groupBy(*extra).agg(
        F.count_distinct("order_id").alias("total_orders"), exact_sum("payment_value").alias("total_payment")
    )


def payment_mix_by_month(w: Warehouse) -> DataFrame:
    """Delivered revenue per purchase month and payment type.

    Payments of one order with equal type and value count once, as in the other revenue reports.
    """
    month = ("order_purchase_year", "order_purchase_month")
    rows = delivered_rows(w, extra=month, of_payment=("payment_type",))
    return rows.groupBy(*month, "payment_type").agg(exact_sum("payment_value").alias("total_payment"))


MICROS_PER_DAY = 86_400_000_000


def delivery_delay_by_state(order_staging: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, mean days delivered after the estimate, late share.

    Orders count once whatever their lines and payments (rows are reduced to one per order
    first). Delays are summed exactly in microseconds; a negative delay is an early delivery.
    """
    delivered = order_staging.where(_is_delivered()).select(
        "order_id", "customer_state", "order_delivered_customer_date", "order_estimated_delivery_date"
    ).distinct()
    delay = F.timestamp_diff("MICROSECOND", F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
    return (
        delivered.withColumn("_delay", delay)
        .groupBy("customer_state")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            (F.sum(F.col("_delay").cast("decimal(38,0)")).cast("double") / F.count("_delay").cast("double") / MICROS_PER_DAY).alias(
                "mean_delay_days"
            ),
            (F.count_if(F.col("_delay") > 0).cast("double") / F.count("_delay").cast("double")).alias("late_share"),
        )
    )


def weekday_purchase_counts(order_staging: DataFrame) -> DataFrame:
    orders = order_staging.select("order_id", "order_purchase_timestamp").distinct()
    ts = F.col("order_purchase_timestamp")
    return (
        orders.groupBy(day_of_week(ts).alias("order_purchase_dow"), day_name(ts).alias("order_purchase_day_name"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def customer_return_cohorts(order_staging: DataFrame) -> DataFrame:
    """Persons and their orders by month of first purchase and calendar months passed since.

    Orders are counted per person and month first. A person then has no more rows than the calendar
    has months, and their first month is found among these.
    """
    ts = F.col("order_purchase_timestamp")
    orders = order_staging.select("customer_unique_id", "order_id", (F.year(ts) * 12 + F.month(ts) - 1).alias("month")).distinct()
    monthly = orders.groupBy("customer_unique_id", "month").agg(F.count("*").alias("orders"))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    return (
        monthly.withColumn("first", first)
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
        .agg(F.count("*").alias("customers"), F.sum("orders").alias("orders"))
        .select(
            F.floor(F.col("first") / 12).cast("int").alias("cohort_year"),
            (F.col("first") % 12 + 1).alias("cohort_month"),
            "months_since",
            "customers",
            "orders",
        )
    )


# Least difference between an order's payments and its lines that is more than rounding.
HALF_CENT = 0.005
EXACT = "decimal(24,6)"


def order_payment_reconciliation(src: Mapping[str, DataFrame]) -> DataFrame:
    """Orders whose payments don't add up to the price and freight of their lines.

    Lines and payments each count once, whatever their copies, and are summed in one pass: both become
    rows of (order, items, paid), so that an order with only one of them needs no outer join.
    """
    lines = src["order_lines"].dropDuplicates(["order_id", "order_item_id"])
    payments = src["order_payments"].dropDuplicates(["order_id", "payment_sequential"])
    zero = F.lit(0).cast(EXACT)
    due = F.col("price").cast(EXACT) + F.col("freight_value").cast(EXACT)
    amounts = lines.select("order_id", due.cast(EXACT).alias("items"), zero.alias("paid")).unionByName(
        payments.select("order_id", zero.alias("items"), F.col("payment_value").cast(EXACT).alias("paid"))
    )
    totals = amounts.groupBy("order_id").agg(F.sum("items").alias("items"), F.sum("paid").alias("paid"))
    apart = totals.where(F.abs(F.col("paid") - F.col("items")) >= F.lit(HALF_CENT).cast(EXACT))
    return apart.join(src["shop_orders"].select("order_id", "order_status"), "order_id", "left").select(
        "order_id",
        "order_status",
        F.col("items").cast("double").alias("items_total"),
        F.col("paid").cast("double").alias("paid_total"),
        (F.col("paid") - F.col("items")).cast("double").alias("difference"),
    )


def category_sales_summary(temp_order: DataFrame) -> DataFrame:
    lines = temp_order.select("order_id", "order_item_id", "product_category_name_english", "price", "freight_value").distinct()
    return lines.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        exact_mean("price").alias("avg_price"),
        exact_mean("freight_value").alias("avg_freight_value"),
    )


def seller_revenue_by_state(order_staging: DataFrame) -> DataFrame:
    lines = order_staging.select("order_id", "order_item_id", "seller_id", "seller_state", "price").distinct()
    return lines.groupBy("seller_state").agg(
        F.count_distinct("seller_id").alias("sellers"),
        F.count(F.lit(1)).alias("items"),
        exact_sum("price").alias("item_revenue"),
    )


def customer_reach_by_state(order_staging: DataFrame, approx: bool = False) -> DataFrame:
    """Distinct persons, customer ids and orders per customer state.

    Rows are first reduced to one per order (customer and person depend on the order), so the
    distinct counts run over order-grain rows rather than line x payment rows.
    """
    orders = order_staging.select("customer_state", "customer_unique_id", "customer_id", "order_id").distinct()

    def distinct(c: str) -> F.Column:
        return (approx_distinct(c) if approx else F.count_distinct(c)).cast("long")

    return orders.groupBy("customer_state").agg(
        distinct("customer_unique_id").alias("customers"),
        distinct("customer_id").alias("customer_ids"),
        distinct("order_id").alias("orders"),
    )


def lead_conversion_by_origin(mql_staging: DataFrame, fact_marketing: DataFrame) -> DataFrame:
    selling = fact_marketing.select("mql_id").distinct().withColumn("_sells", F.lit(True))
    leads = mql_staging.select("mql_id", "origin", "seller_id").join(selling, "mql_id", "left")
    return leads.groupBy("origin").agg(
        F.count_distinct("mql_id").alias("leads"),
        F.count_distinct(F.when(F.col("seller_id").isNotNull(), F.col("mql_id"))).alias("won"),
        F.count_distinct(F.when(F.col("_sells"), F.col("mql_id"))).alias("won_with_sales"),
    )


def sales_rep_deal_counts(dim_deals: DataFrame, fact_marketing: DataFrame) -> DataFrame:
    per_deal = fact_marketing.groupBy("deal_id").agg(
        F.count(F.lit(1)).alias("won_leads"), exact_sum("declared_monthly_revenue").alias("declared_revenue")
    )
    return dim_deals.join(per_deal, "deal_id", "left").select(
        "sdr_id",
        "sr_id",
        F.coalesce(F.col("won_leads"), F.lit(0)).cast("long").alias("won_leads"),
        F.coalesce(F.col("declared_revenue"), F.lit(0.0)).alias("declared_revenue"),
    )


def unsold_products(fact_order: DataFrame, dim_products: DataFrame) -> DataFrame:
    unsold = fact_order.where(F.col("order_id").isNull()).select("product_unique_id")
    return dim_products.join(unsold, "product_unique_id", "left_semi").select(
        "product_id", "product_category_name", "product_category_name_english"
    )


PREVIEW_COLUMNS = [
    "order_id",
    "order_item_id",
    "payment_sequential",
    "customer_id",
    "order_status",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "payment_type",
    "payment_value",
]


def preview_staging(order_staging: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in (order, item, payment) order: a stable preview of a fresh load."""
    order = [F.col(c).asc_nulls_last() for c in PREVIEW_COLUMNS[:3]]
    return order_staging.select(*PREVIEW_COLUMNS).orderBy(*order).limit(n)


def staging_null_keys(w: Warehouse) -> DataFrame:
    from starmart.operators.quality import union_all

    pairs = (("order_staging", "order_id"), ("product_staging", "product_id"), ("mql_staging", "mql_id"))
    return union_all(
        [
            w.table(t)
            .agg(F.count_if(F.col(k).isNull()).cast("long").alias("null_rows"), F.count(F.lit(1)).alias("total_rows"))
            .select(F.lit(t).alias("table_name"), F.lit(k).alias("key_column"), "null_rows", "total_rows")
            for t, k in pairs
        ]
    )


RECONCILE_PAIRS = (
    ("dim_order", "order_id", "order_staging"),
    ("dim_time", "order_purchase_timestamp", "order_staging"),
    ("dim_customer", "customer_id", "order_staging"),
    ("dim_seller", "seller_id", "order_staging"),
    ("dim_cate_translation", "product_category_name", "product_staging"),
    ("dim_marketing_qualified_leads", "mql_id", "mql_staging"),
)


def reconcile_counts(w: Warehouse, approx: bool = False) -> DataFrame:
    """Each dimension's size against the distinct keys of its staging table.

    With ``approx`` the staged side is a HyperLogLog sketch estimate and the flag allows 5%.
    """
    from starmart.operators.quality import union_all

    frames = []
    for dim, key, staged in RECONCILE_PAIRS:
        counter = approx_distinct(key) if approx else F.count_distinct(key)
        label = [F.lit(dim).alias("table_name"), F.lit(key).alias("key_column")]
        frames.append(
            w.table(dim).agg(F.count(F.lit(1)).alias("dim_rows")).select(
                *label, "dim_rows", F.lit(None).cast("long").alias("staged_distinct")
            )
        )
        frames.append(
            w.table(staged).agg(counter.cast("long").alias("staged_distinct")).select(
                *label, F.lit(None).cast("long").alias("dim_rows"), "staged_distinct"
            )
        )
    # Two one-row counts per dimension, folded into one row each.
    out = union_all(frames).groupBy("table_name", "key_column").agg(
        F.max("dim_rows").alias("dim_rows"), F.max("staged_distinct").alias("staged_distinct")
    )
    if approx:
        return out.withColumn(
            "within_bound", F.abs(F.col("dim_rows") - F.col("staged_distinct")) <= F.col("staged_distinct") * 0.05
        )
    return out.withColumn("matches", F.col("dim_rows") == F.col("staged_distinct"))
