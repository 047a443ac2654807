"""Reports on text that people typed: city names and review comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import composed_lower, plain, tidy
from starmart.operators.quality import union_all
from starmart.plans.sales import LOW_SCORE

WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


def conform_city_names(buyers: DataFrame, merchants: DataFrame) -> DataFrame:
    """One name for all spellings of a city within its state, for each raw (state, city).

    Spellings may differ in case, accents and white space. The tidied spelling with the most rows wins;
    of equals the shortest, then the last in code point order. Rows are counted per raw spelling first,
    so only distinct spellings are compared.
    """
    places = union_all(
        [df.select(F.col(f"{who}_state").alias("state"), F.col(f"{who}_city").alias("city")) for who, df in (("customer", buyers), ("seller", merchants))]
    )
    spellings = places.where(F.col("city").isNotNull()).groupBy("state", "city").agg(F.count("*").alias("source_rows"))
    spellings = spellings.withColumns({"tidy": tidy("city"), "plain": plain("city")})
    rows = F.sum("source_rows").over(Window.partitionBy("state", "plain", "tidy"))
    best = F.max(F.struct("rows", -F.length("tidy"), "tidy")).over(Window.partitionBy("state", "plain"))
    named = spellings.withColumn("rows", rows).withColumn("best", best)
    return named.select("state", "city", F.col("best.tidy").alias("conformed_city"), "source_rows")


def complaint_words_by_category(temp_order: DataFrame, reviews: DataFrame, low: int = LOW_SCORE) -> DataFrame:
    """Per product category: the words of reviews scored at most ``low``, and how they go with low scores.

    A review with a title or message counts once in every category of its order, and once per word.
    ``lift`` is the share of low scores among the reviews with the word, by that among all reviews of
    the category.
    """
    category = "product_category_name_english"
    categories = temp_order.select("order_id", category).distinct()
    given = reviews.dropDuplicates(["review_id", "order_id"])
    title, message = F.col("review_comment_title"), F.col("review_comment_message")
    given = given.where(title.isNotNull() | message.isNotNull()).select(
        "order_id",
        (F.col("review_score") <= low).cast("int").alias("low"),
        F.array_distinct(F.regexp_extract_all(composed_lower(F.concat_ws("\n", title, message)), F.lit(WORD), F.lit(0))).alias("words"),
    )
    # The empty word stands for the review itself, so that one pass counts both.
    said = given.join(categories, "order_id").select(category, "low", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"))
    counts = said.groupBy(category, "word").agg(F.count("*").alias("reviews"), F.sum("low").alias("low_reviews"))
    overall = counts.where("word = ''").select(F.col(category).alias("_category"), (F.col("low_reviews") / F.col("reviews")).alias("_share"))
    words = counts.where("word <> '' AND low_reviews > 0").join(overall, F.col(category).eqNullSafe(F.col("_category")))
    return words.select(category, "word", "reviews", "low_reviews", (F.col("low_reviews") / F.col("reviews") / F.col("_share")).alias("lift"))
