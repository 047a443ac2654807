"""Quality rules as a short-circuit cascade, in DataFrame expressions only.

Every document is measured once (words, symbols, repeated lines, repeated phrases). The rules then
run as one ``CASE`` expression, so a document that one rule rejects never pays for the next. Their
order comes from a small sample: each rule's cost and share of rejections are measured there, and
rules that reject most per unit of cost run first. The order changes the time a run takes, never
a verdict, because a document is kept only if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import WORD, read_table, store

PHRASE = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The sample that decides the order of the rules leaves out longer texts, so that its size is bounded.
SAMPLE_ROWS = 1000
SAMPLE_CHARS = 20_000
SAMPLE_COPIES = 10
LEAST_SECONDS = 0.001


@dataclass(frozen=True)
class Rule:
    """A named condition under which a document is rejected; it may read measures and the text."""

    name: str
    rejects: Column


def default_rules(text: str = "text") -> list[Rule]:
    """Rules for running prose in languages that put spaces between words.

    The limits are wide: ordinary prose stays far inside them.
    """
    t, n = F.col(text), F.col("n_words")
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * n),
        Rule("repeated_lines", F.col("n_dup_lines") > 0.5 * F.col("n_lines")),
        Rule("long_words", F.col("word_chars") > 40 * n),
        Rule("exclamations", F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit(""))) > 0.2 * n),
        Rule("capitals", F.regexp_count(t, F.lit(r"\p{Lu}{2,}")) > 0.4 * n),
        Rule("digits", F.regexp_count(t, F.lit("[0-9]")) > 0.3 * F.col("word_chars")),
    ]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words to every row.

    ``n_lines`` counts lines that hold a word; ``n_dup_lines`` those among them equal to an earlier
    one. ``n_repeat_words`` counts words inside a three-word phrase that the text holds at least
    twice. A NULL text counts as empty; existing columns of these names are replaced.

    Phrases are compared by 64-bit hash. Only texts with a repeated hash go on: their hashes are
    sorted with the phrase's position in the low bits, which puts equal phrases side by side, so a
    text of n words takes n log n steps however often its phrases repeat.
    """
    words, phrases, ordered, bits = (F.col(f"__{c}") for c in ("words", "phrases", "ordered", "bits"))
    t = F.coalesce(F.col(text), F.lit(""))

    def position(x: Column) -> Column:
        return x.bitwiseAND(F.col("__low"))

    def equal(x: Column, y: Column) -> Column:
        whole = F.get(phrases, position(x).cast("int")) == F.get(phrases, position(y).cast("int"))
        return F.coalesce((F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0) & whole, F.lit(False))

    measured = (
        docs.withColumn("__words", F.regexp_extract_all(t, F.lit(WORD), F.lit(0)))
        .withColumn("__lines", F.filter(F.split(t, "\n", -1), lambda x: x.rlike(WORD)))
        .withColumn(
            "__phrases",
            F.transform(
                F.slice(words, 1, F.greatest(F.size(words) - (PHRASE - 1), F.lit(0))),
                lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, PHRASE)]),
            ),
        )
        .withColumn("__bits", F.when(F.size(F.array_distinct(phrases)) < F.size(phrases), F.length(F.bin(F.size(phrases)))))
        .withColumn("__low", F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
        .withColumn(
            "__ordered",
            F.when(
                bits.isNotNull(),
                F.sort_array(F.transform(phrases, lambda h, i: h.bitwiseOR(F.col("__low")).bitwiseXOR(F.col("__low")).bitwiseOR(i))),
            ),
        )
        .withColumn(
            "__repeats",
            F.filter(ordered, lambda x, i: equal(x, F.get(ordered, i + 1)) | equal(x, F.get(ordered, i - 1))),
        )
        .withColumns(
            {
                "n_words": F.size("__words").cast("long"),
                "word_chars": F.length(F.array_join("__words", "")).cast("long"),
                "n_symbols": F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_lines": F.size("__lines").cast("long"),
                "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
                "n_repeat_words": F.when(
                    bits.isNotNull(),
                    F.size(
                        F.array_distinct(
                            F.flatten(
                                F.transform("__repeats", lambda x: F.array(*[position(x) + k for k in range(PHRASE)]))
                            )
                        )
                    ),
                )
                .otherwise(0)
                .cast("long"),
            }
        )
    )
    return measured.drop("__words", "__lines", "__phrases", "__bits", "__low", "__ordered", "__repeats")


def base_failed() -> Column:
    """True for texts that are too short or mostly made of repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Sort rules by rejections per second, both measured on the first ``sample_rows`` rows of ``docs``.

    ``docs`` must hold the measures. Each rule runs over several copies of the sample, and the time of a
    rule that does nothing is taken off, so that starting a job doesn't count. Rules that reject nothing
    in the sample come last, cheapest first. The sample decides only the order, never a verdict.
    """
    # Collecting a limit reads only as many partitions as it needs.
    rows = docs.limit(sample_rows).collect()
    if not rows or len(rules) < 2:
        return list(rules)
    sample = store(docs.sparkSession.createDataFrame(rows, docs.schema, verifySchema=False).coalesce(1), "rule-sample")
    copies = sample.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_COPIES))))

    def measured(rejects: Column) -> tuple[int, float]:
        counted, times = copies.agg(F.count_if(rejects)), []
        # The first run also compiles the rule.
        for _ in range(3):
            started = time.perf_counter()
            rejected = counted.first()[0]
            times.append(time.perf_counter() - started)
        return rejected, min(times)

    _, idle = measured(F.col("__copy") < 0)
    ranked = []
    for rule in rules:
        rejected, seconds = measured(rule.rejects)
        seconds = max(seconds - idle, LEAST_SECONDS)
        ranked.append((-rejected / seconds, seconds, rule))
    return [rule for _, _, rule in sorted(ranked, key=lambda x: x[:2])]


def first_rejection(rules: Sequence[Rule]) -> Column:
    """The name of the first rule that rejects a row, or NULL; later rules are not evaluated."""
    if not rules:
        return F.lit(None).cast("string")
    chain = F.when(rules[0].rejects, F.lit(rules[0].name))
    for rule in rules[1:]:
        chain = chain.when(rule.rejects, F.lit(rule.name))
    return chain


def apply_rules(docs: DataFrame, text: str = "text", rules: Sequence[Rule] | None = None) -> DataFrame:
    """Measure ``docs`` and add base_failed and kept; every row comes back, in any order.

    A NULL text counts as empty and fails the base; repeated rows get equal verdicts; an empty table
    gives an empty table. A rule whose condition is NULL does not reject.
    """
    rules = default_rules(text) if rules is None else list(rules)
    ordered = order_rules(measure(docs.where(F.length(text) <= SAMPLE_CHARS), text), rules)
    return measure(docs, text).withColumn("base_failed", base_failed()).withColumn(
        "kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(first_rejection(ordered).isNull())
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document of ``<root>/documents.parquet``."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    return apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns unchanged.

    The row number stops Spark from moving the filter below the measures, where it would compute
    them again for every place that uses them.
    """
    judged = apply_rules(docs.withColumn("__text", F.col("text")), "__text")
    judged = judged.select(*docs.columns, F.col("kept").alias("__kept"), F.monotonically_increasing_id().alias("__row"))
    return judged.where((F.col("__row") >= 0) & F.col("__kept")).select(*docs.columns)
