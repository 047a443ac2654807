"""Dimensions built from staging rows: distinct members, natural or surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.compact import pack_ids, unpack_ids
from starmart.functions.matching import match_on
from starmart.operators.keys import assign_keys, max_key


def members(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``columns``; NULL equals NULL, as in ``SELECT DISTINCT``."""
    return unpack_ids(pack_ids(staged.select(*columns)).distinct())


def keyed_dimension(
    staged: DataFrame,
    columns: Sequence[str],
    key_name: str,
    start: int = 0,
) -> DataFrame:
    """Distinct members of ``columns`` numbered start+1.. in natural-key order, key column first."""
    return assign_keys(members(staged, columns), columns, key_name, start)


def new_members(existing: DataFrame, staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``columns`` in ``staged`` that ``existing`` lacks; NULL equals NULL.

    ``existing`` is first reduced to the members that ``staged`` has, so that a small batch never
    makes a large stored dimension move.
    """
    candidates = pack_ids(staged.select(*columns))
    stored = pack_ids(existing.select(*columns))
    known = stored.join(candidates, match_on(stored, candidates, columns, null_safe=True), "left_semi")
    # Grouping compares NULLs as equal and moves each side once; a null-safe join would move both again.
    both = candidates.withColumn("_known", F.lit(False)).unionByName(known.withColumn("_known", F.lit(True)))
    found = both.groupBy(*columns).agg(F.bool_or("_known").alias("_known"))
    return unpack_ids(found.where(~F.col("_known")).select(*columns))


def append_members(
    existing: DataFrame,
    staged: DataFrame,
    columns: Sequence[str],
    key_name: str,
) -> DataFrame:
    """Add members of ``staged`` that ``existing`` lacks, numbered after its largest key.

    Existing rows and their keys are returned unchanged; loading the same batch twice adds
    nothing.
    """
    new = new_members(existing, staged, columns)
    keyed_new = assign_keys(new, columns, key_name, start=max_key(existing, key_name))
    return existing.select(key_name, *columns).unionByName(keyed_new)
