"""Looking up dimension keys and attributes for fact rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PREFIX = "_lk_"


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    take: Sequence[str],
    null_safe: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Attach ``take`` columns of the ``dim`` rows whose ``on`` columns equal the fact row's.

    With ``null_safe`` a NULL attribute matches a NULL one; otherwise a fact row with a NULL in
    ``on`` finds no member (and is dropped by an inner lookup). The fact keeps its own ``on``
    columns. No join strategy is forced: Spark broadcasts a dimension only when its measured
    size is under the broadcast threshold, and adaptive execution splits skewed keys.
    """
    d = dim.select(*[F.col(c).alias(_PREFIX + c) for c in on], *take)
    conds = [fact[c].eqNullSafe(d[_PREFIX + c]) if null_safe else fact[c] == d[_PREFIX + c] for c in on]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return fact.join(d, cond, how).drop(*[_PREFIX + c for c in on])
