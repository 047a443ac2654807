"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.storage import materialise

LEAST_ORDERS = 2


def products_bought_together(order_staging: DataFrame, least: int = LEAST_ORDERS) -> DataFrame:
    """Pairs of products that at least ``least`` orders hold together, both ways round.

    ``confidence`` is the share of the product's orders that hold the other one too; ``lift`` compares it
    with the share of all orders that do. Products in too few orders can't be in a pair and are left out
    before products of an order meet, which removes most of them.
    """
    held = materialise(order_staging.select("order_id", "product_id").distinct())
    total = held.agg(F.count_distinct("order_id")).first()[0]
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= least)
    frequent = held.join(orders, "product_id", "left_semi").select("order_id", "product_id")
    others = frequent.select("order_id", F.col("product_id").alias("other_product_id"))
    met = frequent.join(others, "order_id").where(F.col("product_id") < F.col("other_product_id"))
    pairs = met.groupBy("product_id", "other_product_id").agg(F.count("*").alias("orders_together"))
    pairs = pairs.where(F.col("orders_together") >= least)
    ways = [F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_product_id")) for a, b in (pairs.columns[:2], pairs.columns[1::-1])]
    both = pairs.select(F.inline(F.array(*ways)), "orders_together")
    other = orders.select(F.col("product_id").alias("other_product_id"), F.col("orders").alias("other_orders"))
    return both.join(orders, "product_id").join(other, "other_product_id").select(
        "product_id",
        "other_product_id",
        "orders_together",
        (F.col("orders_together") / F.col("orders")).alias("confidence"),
        (F.col("orders_together") * F.lit(total) / (F.col("orders") * F.col("other_orders"))).alias("lift"),
    )
