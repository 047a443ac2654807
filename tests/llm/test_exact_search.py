"""Exact search against the inner products of all rows. All vectors are made up."""

from math import floor, isfinite

import numpy as np

from starmart.llm import exact_search


def expected(rows, asked, count, scale=1024):
    def whole(rows):
        ok = [(i, v) for i, v in rows if i is not None and v is not None and all(c is not None and isfinite(c) for c in v)]
        return [(i, [floor(c * scale) for c in v]) for i, v in ok]

    out = []
    for query_id, q in whole(asked):
        scores = [(-sum(a * b for a, b in zip(v, q)), i) for i, v in whole(rows) if i != query_id and len(v) == len(q)]
        out += [(query_id, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:count])]
    return sorted(out)


def check(spark, rows, asked, count=10):
    def table(rows):
        return spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, v array<float>, rank int")

    found = exact_search.top_k(table(rows), table(asked), "v", count)
    assert sorted(map(tuple, found.collect())) == expected(rows, asked, count)


def test_random_rows_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 300)
    draw = np.random.default_rng(4)
    rows = [(n, [float(np.float32(c)) for c in v]) for n, v in enumerate(draw.standard_normal((1000, 12)) / 4)]
    rows += [(2000 + n, rows[n][1]) for n in range(30)]
    nan, inf = float("nan"), float("inf")
    rows += [(3000, None), (3001, [nan] * 12), (3002, [inf] * 12), (3003, [None] * 12), (3004, [0.0] * 12), (3005, [1.0, 2.0])]
    rows += [(3006, []), (3007, [0.5, 0.25]), (None, [1.0] * 12)]
    check(spark, rows, [r for r in rows if r[0] is not None and (r[0] % 40 == 0 or r[0] > 2990)])


def test_fewer_rows_than_asked_for(spark):
    rows = [(n, [n / 4, -1.0]) for n in range(5)]
    check(spark, rows, rows)
    check(spark, rows, [], 3)
    check(spark, [], rows, 3)


def test_reading_stops_early_when_few_rows_matter():
    x = np.random.default_rng(2).integers(-20, 20, (5000, 16))
    x[:12] = 900
    index = exact_search.ImpactIndex(x)
    members = index.possible_members(np.full(16, 700), 10, np.array([3]))
    assert set(range(12)) - {3} <= set(members.tolist()) and len(members) < 300


def test_scores_beyond_64_bits(spark):
    rows = [(1, [1e18, 1e18]), (2, [1e17, 3e17]), (3, [-1e18, 0.0]), (4, [1.0, 1.0])]
    found = exact_search.top_k(spark.createDataFrame(rows, "vec_id long, v array<double>"), spark.createDataFrame(rows[:1], "vec_id long, v array<double>"), "v")
    assert [r.score for r in found.orderBy("rank").collect()][0] == 2**63 - 1
