"""The order fact against product history: each sale keeps the product version valid when it was bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.compact import pack_ids, unpack_ids
from starmart.operators import quality
from starmart.plans.warehouse import FACT_MEASURES, FOREIGN_KEYS, ROW, Warehouse
from starmart.sources.storage import materialise

VERSION_COLUMNS = ["product_unique_id", *FACT_MEASURES, "rowstartdate", "change_seq"]


def versions_on(history: DataFrame, days: DataFrame) -> DataFrame:
    """The version valid on each distinct (product_id, day) of ``days``: start <= day < end.

    Days before a product's first version take the earliest version that lasts at least a day. Versions
    and days of a product go through time in one sequence, so no day is compared with every version;
    a product has no more days than the calendar, however often it sells.
    """
    lasting = history.where(F.col("rowstartdate") < F.col("rowenddate")).withColumn("_version", F.struct(*VERSION_COLUMNS))
    first = F.row_number().over(Window.partitionBy("product_id").orderBy("rowstartdate", "change_seq")) == 1
    begins = lasting.select(
        "product_id", F.when(first, F.lit("0001-01-01").cast("date")).otherwise(F.col("rowstartdate")).alias("day"), "_version"
    )
    sequence = begins.unionByName(days.select("product_id", "day").distinct(), allowMissingColumns=True)
    # A version that starts on a day comes before that day.
    order = Window.partitionBy("product_id").orderBy("day", F.col("_version").isNull())
    valid = sequence.withColumn("_valid", F.last("_version", ignorenulls=True).over(order))
    return valid.where(F.col("_version").isNull() & F.col("_valid").isNotNull()).select("product_id", "day", "_valid.*")


def fact_order_versions(w: Warehouse, history: DataFrame) -> DataFrame:
    """The rows of the order fact, each with its product's version of the purchase day.

    Columns are those of the order fact, then product_id, rowstartdate and change_seq of the version.
    Products of ``history`` without a sale add a row with their current version.
    """
    history = pack_ids(history)
    # Only row numbers, products and days meet the history; whole rows move once, as for the order fact.
    day = F.to_date("order_purchase_timestamp").alias("day")
    sold = materialise(pack_ids(w.sold_products(False, "order_purchase_timestamp").select(ROW, "product_id", day)))
    valid = sold.join(versions_on(history, sold), ["product_id", "day"]).drop("day")
    valid = valid.withColumnsRenamed({m: f"_p_{m}" for m in FACT_MEASURES})
    sales = w.sales(valid, further=["product_id", "rowstartdate", "change_seq"])
    current = history.where(F.col("current_flag") == "Y").select("product_id", *VERSION_COLUMNS)
    unsold = current.join(pack_ids(sales.select("product_id")).distinct(), "product_id", "left_anti")
    return sales.unionByName(unpack_ids(unsold), allowMissingColumns=True)


def foreign_key_findings(w: Warehouse, fact: DataFrame, history: DataFrame) -> list[DataFrame]:
    """Violations of the order fact's eight foreign keys, products being looked up in ``history``."""
    return [
        quality.foreign_key_violations(fact, name, column, history if dim == "dim_products" else w.table(dim), key)
        for name, column, dim, key in FOREIGN_KEYS
        if name == "fact_order"
    ]
