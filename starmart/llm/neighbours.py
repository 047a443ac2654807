"""Approximate nearest neighbours with a hash-prefix forest.

Each tree gives every vector a long string of hash bits and keeps them sorted. A query first goes
down to the longest prefix it shares with any row of a tree, then up in all trees at once, one bit
at a time, until the rows under its prefixes are enough. These candidates are scored exactly.

Rows are dealt to blocks of bounded size with a forest each, and every query meets every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, store

NEIGHBOURS = 20
TREES = 10
BITS = 32
SHARE = 2.0
BLOCK_ROWS = 8192
BLOCK_QUERIES = 4096
SEED = 5


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither NULL nor zero and has only finite components, as doubles."""
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.withColumn(vector, value).where(finite & F.exists(value, lambda x: x != 0))


def _codes(x: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Hash bits of every row in each tree (tree, row), as numbers whose high bits come first."""
    bits = (x @ planes > 0).reshape(len(x), TREES, BITS)
    return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T


def _ranges(trees: np.ndarray, asked: np.ndarray, wanted: float) -> tuple[np.ndarray, np.ndarray]:
    """For every tree and query the range of sorted rows under the longest prefix that suffices."""
    shape = asked.shape
    low, high = np.zeros(shape, np.int64), np.full(shape, trees.shape[1])
    open_ = np.arange(shape[1])
    for up in range(BITS + 1):
        prefix = asked[:, open_] >> up << up
        a = np.stack([np.searchsorted(t, p) for t, p in zip(trees, prefix)])
        b = np.stack([np.searchsorted(t, p + (1 << up)) for t, p in zip(trees, prefix)])
        low[:, open_], high[:, open_] = a, b
        open_ = open_[(b - a).sum(0) < wanted]
        if not len(open_):
            break
    return low, high


def _search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, count: int, share: float) -> pa.Table:
    """The best ``count`` candidates of every query among the rows of one block."""
    # With one more component all rows are equally long, and the largest product is the smallest angle.
    norms = (x**2).sum(1)
    planes = np.random.default_rng(SEED).standard_normal((x.shape[1] + 1, TREES * BITS))
    codes = _codes(np.c_[x, np.sqrt(norms.max() - norms)], planes)
    order = np.argsort(codes, axis=1, kind="stable")
    # So many rows under all prefixes leave more than ``count`` under one of them, unless there are fewer.
    wanted = max(share * len(x), TREES * (count + 1))
    low, high = _ranges(np.take_along_axis(codes, order, 1), _codes(np.c_[q, np.zeros(len(q))], planes), wanted)
    found = []
    for n in range(len(q)):
        mark = np.zeros(len(x), bool)
        for tree in range(TREES):
            mark[order[tree, low[tree, n] : high[tree, n]]] = True
        at = np.flatnonzero(mark & (ids != query_ids[n]))
        score = x[at] @ q[n]
        if len(at) > count:
            least = np.partition(score, -count)[-count]
            at = at[score >= least - 1e-9 * (1 + abs(least))]
        # Summed in one order wherever a row lies, so that equal vectors get equal scores.
        score = (x[at] * q[n]).sum(1)
        best = np.lexsort((ids[at], -score))[:count]
        found.append((np.full(len(best), query_ids[n]), ids[at][best], score[best]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), (np.concatenate(c) for c in zip(*found)))))


def nearest(
    vectors: DataFrame, queries: DataFrame, vector: str, count: int = NEIGHBOURS, share: float = SHARE
) -> DataFrame:
    """query_id, rank, vec_id and score of the ``count`` rows with the largest inner product found.

    A query's own vec_id is no candidate; ties go to the smaller vec_id; only vectors of the same
    length are compared. Unusable vectors take no part. ``share`` sets how far to ascend: until the
    rows under the prefixes of all trees come to this many times a block's rows.
    """

    def prepared(df: DataFrame) -> DataFrame:
        df = usable(df.select("vec_id", F.col(vector).alias("vector")), "vector").where("vec_id is not null")
        return df.withColumn("dim", F.size("vector"))

    rows, asked = prepared(vectors), prepared(queries)

    def parts(df: DataFrame, name: str, size: int) -> DataFrame:
        return df.groupBy("dim").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    plan = store(parts(rows, "blocks", BLOCK_ROWS).join(parts(asked, "chunks", BLOCK_QUERIES), "dim"), "search-plan")

    def dealt(df: DataFrame, own: str, count_own: str, other: str, count_other: str) -> DataFrame:
        df = df.join(plan, "dim").withColumn(own, F.pmod(F.xxhash64("vec_id", F.lit(SEED)), F.col(count_own)).cast("int"))
        df = df.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(count_other) - 1)))
        names = ["dim", "block", "chunk", "vec_id", "vector"]
        # toDF gives both sides columns of their own, since they may stem from the same table.
        return df.select(*names).toDF(*names).groupBy("dim", "block", "chunk")

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table["vector"].combine_chunks().flatten().to_numpy()
        return table["vec_id"].to_numpy(), values.reshape(len(table), -1)

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(rows) or not len(asked):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return _search(*arrays(rows), *arrays(asked), count, share)

    found = (
        dealt(rows, "block", "blocks", "chunk", "chunks")
        .cogroup(dealt(asked, "chunk", "chunks", "block", "blocks"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, root: str) -> DataFrame:
    """Nearest rows of ``<root>/embeddings.parquet`` to every twentieth of its ids."""
    vectors = read_table(spark, root, "embeddings", "vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), "embedding")
