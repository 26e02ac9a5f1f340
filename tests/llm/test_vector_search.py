import math
import random

from exeledger.llm import vector_search


def brute(rows, k):
    fit = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in {(i, tuple(v)) for i, v in fit if i % 5 == 0}:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in fit if i != q)
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def searched(spark, rows, k, block_rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    vectors = vector_search.quantised(table, "vec_id", "embedding")
    return sorted(map(tuple, vector_search.top_k(vectors.where("id % 5 = 0"), vectors, k, block_rows).collect()))


def test_equals_brute_force_over_many_blocks(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(40)]) for i in range(300)]
    rows += [(i + 300, rows[7][1]) for i in range(20)]  # ties
    rows += [(900, None), (901, [None] * 40), (905, [math.nan] * 40), (910, [math.inf] * 40)]
    got = searched(spark, [(*r, "x") for r in rows], 5, 64)
    assert got == brute(rows, 5)


def test_blocks_meet_when_dealt_over_many_tasks(spark, uncoalesced):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(200)]
    assert searched(spark, [(*r, "x") for r in rows], 5, 20) == brute(rows, 5)


def test_huge_components_stay_exact(spark):
    rows = [(i, [2.0**18 + i, -(2.0**17) * i, 1.0]) for i in range(12)]
    assert searched(spark, [(*r, "x") for r in rows], 3, 4) == brute(rows, 3)


def test_few_or_no_rows(spark):
    assert searched(spark, [(0, [1.0], "x"), (1, [2.0], "x")], 5, 64) == [(0, 1, 1, 256 * 512)]
    assert searched(spark, [], 5, 64) == []
