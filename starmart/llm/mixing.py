"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. A document's whole copies are certain; the rest of the
target is filled by one more copy of some documents. Those are ranked by their random odds divided
by the odds of their inclusion, and taken in that order; one that is longer than what the source
still needs is passed over. The places where this happens are found from sums over narrow score
ranges, so no task has to rank a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import WORD, read_table, store
from starmart.operators.keys import assign_keys

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SEED = 7
RANGES_PER_UNIT = 1024


def with_size(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add __size, the number of words, and __luck, a number in (0, 1) that a row always draws again."""
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id", "source", text), 11)
    return docs.withColumns(
        {
            "__size": F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"),
            "__luck": (drawn + F.lit(0.5)) / F.lit(2.0**53),
        }
    )


def source_targets(sized: DataFrame) -> DataFrame:
    """source, source_size and target of every source.

    Sources in code point order, NULL last, weigh WEIGHTS in turn and share the words of all. A
    target stops at MAX_COPIES times its source's words; the excess goes to the others by weight.
    """
    sums = sized.groupBy("source").agg(F.sum("__size").alias("source_size"), F.count("*").alias("rows"))
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), F.pmod(F.col("number") - 1, F.lit(len(WEIGHTS))).cast("int"))
    sources = store(assign_keys(sums, ["source"], "number").withColumn("weight", weight), "sources")
    most = MAX_COPIES * F.col("source_size")
    total, level, capped = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0, None
    while True:
        # The level is the target per unit of weight. It only rises while more sources reach their cap.
        at_cap = most <= level * F.col("weight")
        full, weights, count = sources.agg(
            F.sum(F.when(at_cap, most)), F.sum(F.when(~at_cap, F.col("weight"))), F.count_if(at_cap)
        ).first()
        if not weights or count == capped:
            break
        capped, level = count, (total - (full or 0)) / weights
    return sources.withColumn("target", F.least(most.cast("double"), F.lit(float(level)) * F.col("weight")))


def _score(luck: Column) -> Column:
    """Log of a row's random odds over its odds of one more copy; lower scores are taken first.

    The chance of a copy is that of a document hit by at least one of the words that are drawn, so
    longer documents come earlier and short ones fill what is left of the target.
    """
    hits = -F.log1p(-F.col("part")) * F.col("__size") * F.col("rows") / F.greatest("source_size", F.lit(1))
    odds = F.when(hits > 40, hits).otherwise(F.ln(F.expm1(hits)))
    return F.ln(luck / (1 - luck)) - odds


def copy_plan(sized: DataFrame) -> DataFrame:
    """For every source: target, whole copies of each document and which documents are taken once more.

    Those have, for one of ``steps``, a score after ``after`` and up to ``upto`` and at most ``most``
    words, or the score ``last``.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.greatest("source_size", F.lit(1))).otherwise(0.0)
    plan = store(
        source_targets(sized)
        .withColumn("whole", F.floor(ratio))
        .withColumn("part", ratio - F.col("whole"))
        .withColumn("need", F.col("part") * F.col("source_size"))
        .withColumn("after", F.lit(float("-inf")))
        .withColumn("steps", F.expr("cast(array() as array<struct<after: double, upto: double, most: double>>)"))
        .withColumn("last", F.lit(None).cast("double")),
        "copy-plan",
    )
    scored = _with_plan(sized.where("__size > 0"), plan).withColumn("score", _score(F.col("__luck")))
    scored = store(scored.where("score is not null").select("source", "score", "__size"), "scores")
    while not plan.where("need >= 1 and after is not null").isEmpty():
        plan = store(_fill(scored, plan), "copy-plan")
    # What is left is less than any document that was passed over; one more may still come closer to the target.
    rest = _with_plan(scored, plan).where(~_taken()).groupBy("source", "need", "score").agg(F.sum("__size").alias("words"))
    closer = rest.where("words < 2 * need").groupBy("source").agg(F.min("score").alias("one"))
    return store(_by_source(plan, closer).withColumn("last", F.col("one")).drop("one"), "copy-plan")


def _fill(scored: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with one more step: documents that fit are taken in order, up to the first that no longer does."""
    fits = _with_plan(scored, plan).where("need >= 1 and score > after and __size <= need")
    fits = fits.select("source", "need", "score", "__size", F.floor(F.col("score") * RANGES_PER_UNIT).alias("range"))
    ranges = fits.groupBy("source", "need", "range").agg(F.sum("__size").alias("words"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    end = (
        ranges.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .where("before <= need")
        .groupBy("source")
        .agg(F.max("range").alias("end"), F.max("before").alias("before"))
        .withColumnRenamed("source", "__source")
    )
    near = fits.join(end, F.col("source").eqNullSafe(F.col("__source")) & (F.col("range") == F.col("end")))
    near = near.groupBy("source", "need", "end", "before", "score").agg(F.sum("__size").alias("words"))
    upto = Window.partitionBy("source").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("before") + F.sum("words").over(upto)
    found = near.withColumn("total", total).groupBy("source", "end", "before").agg(
        F.max(F.when(F.col("total") <= F.col("need"), F.col("score"))).alias("exact"),
        F.max(F.when(F.col("total") <= F.col("need"), F.col("total"))).alias("filled"),
        F.min(F.when(F.col("total") > F.col("need"), F.col("score"))).alias("refused"),
    )
    found = found.select(
        "source",
        F.coalesce("exact", F.col("end") / RANGES_PER_UNIT - 1e-9).alias("upto"),
        F.coalesce("filled", "before").alias("filled"),
        "refused",
    )
    step = F.struct("after", "upto", F.col("need").alias("most"))
    return _by_source(plan, found).select(
        *(c for c in plan.columns if c not in ("need", "after", "steps")),
        (F.col("need") - F.coalesce("filled", F.lit(0))).alias("need"),
        F.col("refused").alias("after"),
        F.when(F.col("upto").isNull(), F.col("steps")).otherwise(F.array_append("steps", step)).alias("steps"),
    )


def _taken() -> Column:
    """Whether a row with its source's plan and its score is taken once more."""
    score, size = F.col("score"), F.col("__size")
    in_step = F.exists("steps", lambda s: (score > s["after"]) & (score <= s["upto"]) & (size <= s["most"]))
    return F.coalesce(in_step | F.coalesce(score == F.col("last"), F.lit(False)), F.lit(False))


def _by_source(plan: DataFrame, found: DataFrame) -> DataFrame:
    found = found.withColumnRenamed("source", "__source")
    return plan.join(found, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")


def _with_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "__source")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and copies, the number of times that the mix takes a row."""
    scored = _with_plan(sized, plan).withColumn("score", _score(F.col("__luck")))
    return scored.withColumn("copies", F.col("whole") + _taken().cast("long"))


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix takes each document of ``<root>/documents.parquet``, and its source's target.

    A NULL text has no words. Reruns draw the same documents; rows that are equal in every column
    are taken together. A source without words gets no target.
    """
    docs = read_table(spark, root, "documents", "doc_id", "source", "text")
    sized = store(with_size(docs).drop("text"), "sized")
    return with_copies(sized, copy_plan(sized)).select(
        "doc_id",
        F.col("__size").alias("size"),
        F.col("source_size").cast("long").alias("source_size"),
        "target",
        (F.col("copies") * F.col("__size")).alias("taken"),
        "source",
        "copies",
    )


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row as often as the mix takes it, columns unchanged."""
    narrow = store(with_size(docs.select("doc_id", "source", "text")).drop("text"), "sized")
    sized = with_size(docs.select(F.struct(*docs.columns).alias("__doc"), "doc_id", "source", "text")).drop("text")
    taken = with_copies(sized, copy_plan(narrow))
    return taken.select("__doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("__doc.*")
