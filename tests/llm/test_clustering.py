"""K-means equals a plain version, whatever the blocks; vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np

from exeledger.llm import clustering

WIDTH = 8


def plain(rows, k, rounds, seed=0):
    fit = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
           if i is not None and v and len(v) == WIDTH and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(fit, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in fit:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = [(i, *reversed(nearest(v))) for i, v in fit]
    total = sum(d for *_, d in found)
    return sorted((i, c, d, sum(e for _, b, e in found if b == c), total, centroids[c]) for i, c, d in found)


def found(spark, rows, k, rounds):
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string")
    vectors = clustering.whole_numbers(table, "vec_id", "embedding", WIDTH)
    return sorted(map(tuple, clustering.clustered(vectors, k, rounds).collect()))


def test_equals_a_plain_version(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 6, 0.3) for _ in range(WIDTH)]) for i in range(900)]
    rows += [(i + 1000, rows[4][1]) for i in range(300)]  # one vector, many times
    rows += [(2000, None), (2001, [None] * WIDTH), (2002, [math.nan] * WIDTH), (2003, [1.0]), (None, [1.0] * WIDTH)]
    assert found(spark, rows, 12, 3) == plain(rows, 12, 3)


def test_large_components_few_rows_and_none(spark):
    rows = [(i, [2.0**17 * (-1) ** i + i] * WIDTH) for i in range(9)]
    assert found(spark, rows, 4, 2) == plain(rows, 4, 2)
    assert found(spark, rows[:2], 4, 2) == plain(rows[:2], 4, 2)
    assert found(spark, [], 4, 2) == []


def test_boxes_rule_out_far_centroids_and_keep_the_nearest():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-900, 900, (40, WIDTH))
    ruled_out = 0
    for _ in range(200):
        block = rng.integers(-900, 900, WIDTH) + rng.integers(-90, 90, (50, WIDTH))
        near = clustering.candidates(block.min(axis=0), block.max(axis=0), centroids)
        best = ((block[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert np.isin(best, near).all()
        ruled_out += len(centroids) - len(near)
    assert ruled_out > 200 * 20


def test_neighbours_on_the_curve_touch():
    side, axes = 2**3, 3
    cells = np.stack(np.meshgrid(*[np.arange(side)] * axes), axis=-1).reshape(-1, axes)
    place = clustering.hilbert_index(cells, 3)
    assert sorted(place) == list(range(side**axes))
    steps = np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1)
    assert (steps == 1).all()
