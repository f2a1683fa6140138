"""Hard negatives against brute force, on made-up vectors with ties, hot and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label string, shard int, score string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    plain = [(i, rng.normal(size=6).round(2).tolist(), "abc"[i % 3]) for i in range(300)]
    hot = [(300 + i, [1.0, 0.5, 0.25, 0.0, 0.0, 0.0], "abc"[i % 3]) for i in range(150)]
    odd = [
        (500, None, "a"), (501, [1.0] * 6, None), (None, [1.0] * 6, "a"), (502, [1.0, None, 0.0, 0.0, 0.0, 0.0], "b"),
        (503, [float("nan")] * 6, "c"), (504, [float("inf")] + [0.0] * 5, "c"), (505, [0.0] * 6, "a"), (506, [], "a"),
        (507, [1.0, 2.0], "a"), (508, [2.0, 1.0], "a"), (509, [0.5, 1.0], "b"), plain[4], plain[4],
    ]
    return [(*r, 0, "clash") for r in [*plain, *hot, *odd]]


def brute(rows: list[tuple], anchors: set, positives: int = 5, negatives: int = 10) -> list[tuple]:
    good = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), c) for i, v, c, *_ in rows
            if i is not None and v and c is not None and None not in v and np.isfinite(v).all()]
    out = []
    for i, v, c in {r[0]: r for r in good if r[0] in anchors}.values():
        others = sorted((-int(v @ w), j, d) for j, w, d in good if j != i and len(w) == len(v))
        for p, j, _ in [o for o in others if o[2] == c][:positives]:
            fits = [(-n, m) for n, m, d in others if d != c and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(i, j, k + 1, m, -p, n) for k, (n, m) in enumerate(fits[:negatives])]
    return sorted(out)


def test_equals_brute_force(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    asked = {*range(0, 510, 7), 4, 507}
    got = hard_negatives.mine(table, table.filter(F.col("vec_id").isin(*asked)))
    assert sorted(map(tuple, got.collect())) == brute(rows, asked)


def test_walks_stop_early_and_stay_exact():
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(20_000, 8)) * 100).astype(np.int64)
    shard = hard_negatives.Shard(np.arange(20_000), np.arange(20_000) % 2, vectors)
    member = vectors[:1]
    centre = hard_negatives._unit(member.astype(float))[0]
    seen = []
    products = hard_negatives._products
    hard_negatives._products = lambda a, b, exact: seen.append(len(b)) or products(a, b, exact)
    try:
        low, high = np.full((1, 1), -(1 << 62)), np.full((1, 1), 1 << 62)
        scores, found = shard.walk(centre, np.array([0]), np.array([0]), member, low, high, True, 5)
    finally:
        hard_negatives._products = products
    best = sorted((-int(s), i) for i, s in enumerate(vectors @ member[0]) if i and i % 2 == 0)[:5]
    assert [(-s, i) for s, i in zip(scores[0, 0], found[0, 0])] == best
    assert sum(seen) < 2_000


def test_large_components_are_exact():
    a, b = np.array([[2**30 + 1, 3]]), np.array([[2**30 - 1, 7]])
    assert hard_negatives._products(a, b, False)[0, 0] == (2**30 + 1) * (2**30 - 1) + 21


def test_nothing_to_mine(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives.mine(table.limit(0), table).count() == 0
    assert hard_negatives.mine(table, table.limit(0)).count() == 0
