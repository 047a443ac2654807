"""Licence scans by digest: a text counts as a known licence if both have the same canonical form.

The canonical form drops case, punctuation, copyright lines and the differences between equivalent
spellings. Whole texts are looked up, and single lines as well, where a notice names a licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.licence_texts import KNOWN
from starmart.llm.tables import read_table

# Spellings that mean the same in a licence.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "merchantibility": "merchantability",
    "favour": "favor",
    "organisation": "organization",
    "per cent": "percent",
    "copyright owner": "copyright holder",
    "v2": "version 2",
    "v3": "version 3",
    "https": "http",
}
# Words that follow "copyright" where a sentence of a licence is broken into lines, not a holder's name.
NO_HOLDER = (
    "notices?|holders?|owners?|ownership|licen[sc]es?|laws?|and|or|on|in|for|to|is|are|if|permission|disclaimer|statement|"
    "treaty|treaties|interest|doctrines|including|resulting|line|also|the software"
)
# "(c)" also marks the third item of a list; before a holder stands a year or a capital letter.
COPYRIGHT_LINE = (
    r"(?im)^[ \t#*/;-]*+(?:copyright\b(?![ \t]*+(?:$|[-.;\"')]|,[ \t]*+\D|(?:" + NO_HOLDER + r")\b))"
    r"|\(c\)(?=[ \t]*+(?:\d|copyright\b|(?!you\b)(?-i:\p{Lu})))|©|all rights reserved\W*$).*$"
)


def canonical(text: Column) -> Column:
    """The canonical form of a text; empty if nothing but copyright lines and punctuation is left."""
    words = F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}]+", " ")
    form = F.concat(F.lit(" "), F.lower(words), F.lit(" "))
    for old, new in SPELLINGS.items():
        form = F.replace(form, F.lit(f" {old} "), F.lit(f" {new} "))
    return F.trim(form)


def _digest(text: Column) -> Column:
    return F.coalesce(F.sha2(canonical(text), 256), F.lit(""))


def licence_digests(spark: SparkSession, known: dict[str, list[str]] | None = None) -> DataFrame:
    """licence and digest of every known text."""
    rows = [(name, text) for name, texts in (known or KNOWN).items() for text in texts]
    texts = spark.createDataFrame(rows, "licence string, text string")
    return texts.where(canonical(F.col("text")) != "").select("licence", _digest(F.col("text")).alias("digest")).distinct()


def find_licences(docs: DataFrame, digests: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, line and licence of every match; line 0 stands for the whole text.

    Texts that are NULL, empty or without a letter or digit match nothing. Repeated rows and texts
    that repeat a notice return a row each time.
    """
    whole = F.array(F.coalesce(F.col(text), F.lit("")))
    parts = F.when(F.instr(F.col(text), "\n") > 0, F.concat(whole, F.split(F.col(text), "\n", -1))).otherwise(whole)
    found = docs.select("doc_id", F.posexplode(parts).alias("line", "part"))
    return found.select("doc_id", "line", _digest(F.col("part")).alias("digest")).join(digests, "digest").drop("digest")


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """Licences in ``<root>/documents.parquet``, as whole texts and as notices on a line of their own."""
    return find_licences(read_table(spark, root, "documents", "doc_id", "text"), licence_digests(spark))
