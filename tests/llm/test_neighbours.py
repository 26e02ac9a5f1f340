"""The search equals a plain one, and rounding never hides a neighbour; vectors are made up for the tests."""

import math
import random

import numpy as np

from exeledger.llm import neighbours


def plain(rows, k):
    fit = sorted({(i, tuple(v)) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)})
    out = []
    for q, a in fit:
        if q % 5 == 0:
            scores = []
            for i, b in fit:
                if i != q:
                    total = 0.0
                    for x, y in zip(a, b):
                        total += x * y
                    scores.append((-total, i))
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def searched(spark, rows, k, block_rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    vectors = neighbours.usable(table, "vec_id", "embedding")
    return sorted(map(tuple, neighbours.nearest(vectors.where("id % 5 = 0"), vectors, k, block_rows).collect()))


def test_equals_a_plain_search_over_many_blocks(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(24)]) for i in range(400)]
    rows += [(i + 400, rows[7][1]) for i in range(60)]  # ties
    rows += [(900, None), (905, [None] * 24), (910, [math.nan] * 24), (915, [math.inf] * 24), (920, [0.0] * 24)]
    rows += rows[:30]  # repeated rows
    rows += [(1000, [1.0, 2.0]), (1001, [1e30] * 24)]
    assert searched(spark, rows, 7, 100) == plain(rows, 7)


def test_blocks_meet_when_dealt_over_many_tasks(spark, uncoalesced):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(200)]
    assert searched(spark, rows, 5, 20) == plain(rows, 5)


def test_few_or_no_rows(spark):
    assert searched(spark, [(0, [1.0]), (1, [2.0])], 5, 64) == [(0, 1, 1, 2.0)]
    assert searched(spark, [(0, [1.0])], 5, 64) == []
    assert searched(spark, [], 5, 64) == []


def test_bounds_hold_and_are_tight():
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(50, 64)), rng.normal(size=(80, 64)) * 10.0 ** rng.integers(-3, 3, (80, 1))
    least, most = neighbours.bounds(neighbours.shortened(a), neighbours.shortened(b))
    exact = a @ b.T
    assert (least <= exact).all() and (exact <= most).all()
    lengths = np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    assert ((most - least) / lengths).max() < 0.05
