"""Surrogate keys: consecutive integers over distinct members, independent of partitioning.

A global ``row_number()`` would sort every member in a single task. Instead the members are
range-partitioned on their natural key and sorted within each partition, so partition ``p``
holds a contiguous, ordered slice of the key space. Each row records its partition and its
position there; the result is stored so that a recomputation cannot move the sampled range
boundaries. The partition sizes (one row per partition, a bound set by configuration,
not by the data) give each partition its offset, and ``offset + position`` is the row's rank in
the total order. The keys therefore equal ``row_number()`` over the natural key (ascending,
NULLs last) whatever the number of partitions or executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.storage import materialise

_PART = "_sm_part"
_POS = "_sm_pos"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_keys(
    members: DataFrame,
    order_by: Sequence[str],
    key_name: str,
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Prepend ``key_name`` = start + 1, start + 2, ... to distinct ``members`` in ``order_by`` order.

    ``order_by`` must identify a member (ties would make the numbering arbitrary). ``start`` lets a
    later load continue after the largest key already given.
    """
    order = [F.col(c).asc_nulls_last() for c in order_by]
    ranged = (
        members.repartitionByRange(_partitions(members, num_partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    frozen = materialise(ranged)
    # One row per partition reaches the driver: bounded by the partition count, not by the data.
    sizes = frozen.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"), F.min(_POS).alias("first")).orderBy(_PART).collect()
    shifts, before = [0] * (sizes[-1][_PART] + 1 if sizes else 1), start
    for part, n, first in sizes:
        shifts[part] = before - first + 1
        before += n
    shift = F.get(F.array(*[F.lit(s).cast("long") for s in shifts]), F.col(_PART))
    return frozen.select((F.col(_POS) + shift).alias(key_name), *[F.col(c) for c in members.columns])


def max_key(df: DataFrame, key_name: str) -> int:
    """Largest key given so far (0 for an empty table); one scalar reaches the driver."""
    value = df.agg(F.max(key_name)).first()[0]
    return int(value or 0)
