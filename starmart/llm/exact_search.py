"""Exact top-k search by inner product over whole numbers, on an impact-ordered index.

The index lists every dimension's postings (row and component) in segments of equal impact, the
component's quantised size. A query reads segments in the order of what they can add to a score,
largest first, and adds them up. What is still unread bounds how far each sum can move. Reading
stops once this proves all but a few rows to be out, and those few are scored exactly.

Rows are dealt to blocks of bounded size with an index each. Every query asks every block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import read_table, store

COUNT = 10
SCALE = 1024
LEVELS = 64
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4096
# Each round reads the segments that can add at least this share of the last round's limit.
ROUND = 0.5
# Reading stops once no more than this share of the rows can still be among the best.
FEW = 0.05
LONG = np.iinfo(np.int64)


class ImpactIndex:
    """Postings of the vectors ``x`` (one per row) by dimension and descending impact."""

    def __init__(self, x: np.ndarray):
        self.x = x
        size = np.abs(x.astype(np.float64))
        self.edge = np.arange(LEVELS + 1) * (size.max(initial=0) / LEVELS)
        level = np.clip(np.searchsorted(self.edge, size, side="left"), 1, LEVELS).astype(np.int8)
        order = np.argsort(-level, axis=0, kind="stable")
        self.rows = np.ascontiguousarray(order.T)
        self.values = np.ascontiguousarray(np.take_along_axis(x, order, 0).T.astype(np.float64))
        # starts[l, d]: number of postings of dimension d with an impact above l.
        self.starts = np.stack([(level > l).sum(0) for l in range(LEVELS + 1)])

    def possible_members(self, q: np.ndarray, count: int, own: np.ndarray) -> np.ndarray:
        """Rows that can be among the ``count`` best for ``q``, rows in ``own`` left out."""
        rows, dims = self.x.shape
        weight = np.abs(q.astype(np.float64))
        limit = (weight * self.edge[-1]).max(initial=0)
        score, read, floor = np.zeros(rows), np.zeros(dims, np.int64), -np.inf
        rounding = 1e-12 * weight.sum() * self.edge[-1]
        while True:
            limit = limit * ROUND if limit > rounding else 0.0
            # The highest impact of each dimension that still cannot add more than the limit.
            with np.errstate(divide="ignore", invalid="ignore"):
                level = np.where(weight > 0, np.searchsorted(self.edge, limit / weight, side="right") - 1, LEVELS)
            level = np.clip(level, 0, LEVELS)
            until = np.maximum(self.starts[level, np.arange(dims)], read)
            new = [(d, slice(read[d], until[d])) for d in np.flatnonzero(until > read)]
            if new:
                at = np.concatenate([self.rows[d, part] for d, part in new])
                added = np.concatenate([self.values[d, part] * q[d] for d, part in new])
                score += np.bincount(at, added, rows)
            read = until
            score[own] = -np.inf
            unread = (weight * self.edge[level])[read < rows].sum()
            if rows - len(own) > count:
                # The exact scores of the rows that lead so far are a floor for the best ones.
                leading = np.argpartition(score, -count)[-count:]
                floor = max(floor, (self.x[leading] @ q.astype(np.float64)).min())
            members = np.flatnonzero((score >= floor - unread - rounding) & (score > -np.inf))
            if not unread or len(members) <= max(count, rows * FEW):
                return members

    def scores(self, q: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Exact inner products; those beyond 64 bits become the largest or smallest long."""
        x = self.x[members]
        if np.abs(q.astype(np.float64)).sum() * self.edge[-1] < 2**62:
            return x @ q
        return np.array([min(max(s, LONG.min), LONG.max) for s in x.astype(object) @ q.astype(object)], np.int64)


def _search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, count: int) -> pa.Table:
    """The best ``count`` rows of one block for every query."""
    index, found = ImpactIndex(x), []
    for query_id, vector in zip(query_ids, q):
        members = index.possible_members(vector, count, np.flatnonzero(ids == query_id))
        score = index.scores(vector, members)
        best = np.lexsort((ids[members], ~score))[:count]
        found.append((np.full(len(best), query_id), ids[members][best], score[best]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def top_k(vectors: DataFrame, queries: DataFrame, vector: str, count: int = COUNT, scale: int = SCALE) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``count`` rows with the largest inner product.

    Both tables have vec_id and ``vector``. Components are multiplied by ``scale`` and rounded down
    first. A query's own vec_id is no candidate; ties go to the smaller vec_id. NULL ids, NULL
    vectors and vectors with NULL or non-finite components take no part. Only vectors of the same
    length are compared. Of query rows with one id, the smallest vector asks. A scaled component or
    score beyond 64 bits counts as the largest or smallest long.
    """

    def prepared(df: DataFrame) -> DataFrame:
        value = F.col(vector).cast("array<double>")
        finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        whole = F.transform(value, lambda x: F.floor(x * scale).cast("long"))
        df = df.where(F.col("vec_id").isNotNull() & finite).select("vec_id", whole.alias("vector"))
        return df.withColumn("dim", F.size("vector"))

    rows = prepared(vectors)
    asked = prepared(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("dim", F.size("vector"))

    def parts(df: DataFrame, name: str, size: int) -> DataFrame:
        return df.groupBy("dim").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    plan = store(parts(rows, "blocks", BLOCK_ROWS).join(parts(asked, "chunks", BLOCK_QUERIES), "dim"), "search-plan")

    def dealt(df: DataFrame, own: str, count_own: str, other: str, count_other: str):
        df = df.join(plan, "dim").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(count_own)).cast("int"))
        df = df.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(count_other) - 1)))
        names = ["dim", "block", "chunk", "vec_id", "vector"]
        # toDF gives both sides columns of their own, since they may stem from the same table.
        return df.select(*names).toDF(*names).groupBy("dim", "block", "chunk")

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table["vector"].combine_chunks().flatten().to_numpy()
        return table["vec_id"].to_numpy(), values.reshape(len(table), table["dim"][0].as_py())

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(rows) or not len(asked):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        return _search(*arrays(rows), *arrays(asked), count)

    found = (
        dealt(rows, "block", "blocks", "chunk", "chunks")
        .cogroup(dealt(asked, "chunk", "chunks", "block", "blocks"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_report(spark: SparkSession, root: str) -> DataFrame:
    """The best rows of ``<root>/embeddings.parquet`` for every hundredth of its ids."""
    vectors = read_table(spark, root, "embeddings", "vec_id", "embedding")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), "embedding")
