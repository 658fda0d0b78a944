"""Exact search, compared with all inner products of small made-up vectors."""

from __future__ import annotations

import math
import random

from hirelake.llm import top_scores as search

VECTORS = "vec_id long, embedding array<float>, label int"


def by_products(rows: list[tuple], queries: set, most: int) -> set[tuple]:
    usable = [
        (i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for query, asked in usable:
        if query in queries:
            scores = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in usable if i != query)
            out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:most], 1)}
    return out


def vectors(spark, seed: int, count: int, width: int):
    draw = random.Random(seed)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(width)], 0) for i in range(count)]
    rows += [(count + i, rows[7][1], 1) for i in range(count // 3)]  # many copies of one vector
    table = spark.createDataFrame(rows, VECTORS)
    return table, [tuple(r) for r in table.collect()]


def test_matches_all_products(spark, monkeypatch):
    table, rows = vectors(spark, 1, 300, 10)
    expected = by_products(rows, set(range(0, 400, 7)), 5)
    for block in (search.VECTORS, 40):
        monkeypatch.setattr(search, "VECTORS", block)
        monkeypatch.setattr(search, "QUERIES", block)
        got = search.top_scores(table, table.where("vec_id % 7 = 0"), 5).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_odd_vectors(spark):
    rows = [
        (0, None, 1), (1, [1.0, None], 1), (2, [float("nan"), 1.0], 1), (3, [float("inf"), 0.0], 1), (None, [1.0, 1.0], 1),
        (4, [1.0, 2.0], None), (5, [-1.0], 1), (6, [], 1), (7, [1e6, 3e6], 1), (8, [-2e6, 1e6], 1),
    ]
    table = spark.createDataFrame(rows, VECTORS).selectExpr("*", "1 as score", "2 as cutoff", "3 as query_id")
    got = {tuple(r) for r in search.top_scores(table, table, 3).collect()}
    assert got == by_products(rows, set(range(10)), 3)
    assert len(got) == 5 * 3
    assert search.top_scores(table.limit(0), table).count() == 0
    assert search.top_scores(table, table.limit(0)).count() == 0
