"""Approximate distinct counts that stay cheap on wide tables and large groups.

``hll_sketch_agg`` keeps one compact binary HyperLogLog sketch per column and group, so even a
hot group costs a fixed few kilobytes, partial sketches merge on the reduce side, and many
columns can be profiled in one pass. With ``LG_K = 14`` the relative standard error is about
0.8%, so estimates stay well inside a 5% tolerance; small sets are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LG_K = 14


def approx_distinct(col: str | Column) -> Column:
    """Estimated number of distinct non-NULL values (text form, so any column type is accepted).

    The sketch skips empty text; the sign in front makes it count.
    """
    c = F.col(col) if isinstance(col, str) else col
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")), LG_K))
    return F.coalesce(estimate, F.lit(0)).cast("long")
