"""Vantage-point trees against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from jobsift.llm import vector_search


def expected(rows, queries, k):
    out = []
    for q, v in queries:
        scored = sorted((-float(np.dot(np.array(v), np.array(x))), i) for i, x in rows if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return out


@pytest.mark.parametrize("copies", [0, 300])
def test_factor_one_is_exact(spark, monkeypatch, copies):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 200)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-4, 5, 5)]) for i in range(600)] + [(1000 + i, [1.0, 2.0, 0.0, 0.0, 1.0]) for i in range(copies)]
    rows = [r for r in rows if any(r[1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest(table, table.filter("vec_id % 20 = 0"), k=7).collect()
    assert sorted(map(tuple, got)) == expected(rows, [r for r in rows if r[0] % 20 == 0], 7)


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0]), (None, [9.0, 9.0]), (8, [-1.0, 0.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, shard int")
    got = vector_search.nearest(table, table.filter("vec_id = 0"))
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 1, 2.0), (0, 2, 8, -1.0)]
    assert vector_search.nearest(table.limit(0), table).collect() == []
    assert vector_search.nearest(table, table.limit(0)).collect() == []
