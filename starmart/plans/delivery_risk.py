"""How likely new orders are to arrive late, learned from the orders delivered so far."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.reports import DELIVERED
from starmart.sources.storage import materialise

SOURCES = ["shop_orders", "order_lines", "buyers", "merchants", "catalog_products"]
# The effect of a longer promise may change its slope after each of these weeks.
BENDS = range(1, 9)
# Standard deviation expected of a trait's effect on the log-odds, before any order is seen.
SPREAD = 0.3
FEATURES = 1 << 18
TOLERANCE = 1e-4


def known_at_purchase(src: Mapping[str, DataFrame]) -> tuple[DataFrame, list[str]]:
    """order_id and the traits that an order has when it is placed, and the traits' names.

    The dearest line stands for the order's seller and category. An order without lines or with an
    unknown buyer keeps its other traits.
    """
    lines = (
        src["order_lines"].dropDuplicates(["order_id", "order_item_id"])
        .join(src["merchants"].select("seller_id", "seller_state"), "seller_id", "left")
        .join(src["catalog_products"].select("product_id", "product_category_name", "product_weight_g"), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.max(F.struct("price", "order_item_id", "seller_id", "seller_state", "product_category_name")).alias("main"),
            F.log1p(F.count("*")).alias("items"),
            F.log1p(F.sum("price")).alias("price"),
            F.log1p(F.sum("freight_value")).alias("freight"),
            F.log1p(F.sum("product_weight_g")).alias("weight"),
        )
    )
    bought, promised = F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")
    weeks = F.datediff(promised, bought) / 7
    traits = {
        "weeks": weeks,
        **{f"weeks_over_{n}": F.greatest(weeks - n, F.lit(0.0)) for n in BENDS},
        "weekday": F.dayofweek(bought).cast("string"),
        "month": F.month(bought).cast("string"),
        "buyer_state": F.col("customer_state"),
        "seller_state": F.col("main.seller_state"),
        "route": F.concat("main.seller_state", F.lit(">"), "customer_state"),
        "same_state": (F.col("main.seller_state") == F.col("customer_state")).cast("int"),
        "seller": F.col("main.seller_id"),
        "category": F.col("main.product_category_name"),
        **{name: F.col(name) for name in ("items", "price", "freight", "weight")},
    }
    buyers = src["buyers"].select("customer_id", "customer_state")
    orders = src["shop_orders"].join(lines, "order_id", "left").join(buyers, "customer_id", "left")
    return orders.select(*src["shop_orders"].columns, F.struct(*[c.alias(name) for name, c in traits.items()]).alias("traits")), list(traits)


def arrived_late() -> Column:
    """1 if the order came on a later calendar day than promised, else 0."""
    return (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).cast("int")


def late_delivery_risk(src: Mapping[str, DataFrame], day: dt.date) -> DataFrame:
    """order_id and late_risk of every order placed on or after ``day``.

    A logistic regression learns from the orders placed and delivered before ``day``. Sellers, routes and
    categories enter by hash, so any number of them fits the model, and a trait seen in few orders
    counts for little. Without an order to learn from the risk is NULL; if all or none of them were late,
    it is 1 or 0.
    """
    orders, names = known_at_purchase(src)
    bought, came, start = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"), F.lit(day).cast("timestamp_ntz")
    learn = (F.col("order_status") == DELIVERED) & (bought < start) & (came < start)
    # Both the learned and the judged orders are read several times.
    orders = materialise(
        orders.where(learn | (bought >= start)).select("order_id", (bought >= start).alias("new"), arrived_late().alias("late"), "traits.*")
    )
    past, new = orders.where("NOT new"), orders.where("new")
    seen, late = past.agg(F.count("*"), F.sum("late")).first()
    if not seen or late in (0, seen):
        return new.select("order_id", F.lit(late / seen if seen else None).cast("double").alias("late_risk"))
    hashed = FeatureHasher(inputCols=names, outputCol="features", numFeatures=FEATURES)
    # The penalty of a mean loss that equals a normal prior of the given spread, however many orders there are.
    model = LogisticRegression(labelCol="late", standardization=False, tol=TOLERANCE, regParam=1 / (SPREAD**2 * seen)).fit(hashed.transform(past))
    return model.transform(hashed.transform(new)).select("order_id", vector_to_array("probability")[1].alias("late_risk"))
