"""Exact top-k search by inner product, with branch and bound over blocks of dimensions.

Queries and candidates are dealt into blocks of bounded size and every query block meets
every candidate block in one task. There, vectors lie column by column. Scores build up
over one block of dimensions at a time; after each, the norms of what is left of the two
vectors bound the final score, and candidates that can no longer reach a query's k best
are dropped. The k best of each block pair are then ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
BLOCK_DIMENSIONS = 16
FOUND = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """`id` and `parts`: floor(scale * x) of every component, taken as double.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    parts = F.transform(vector_col, lambda x: x.cast("double"))
    unfit = F.exists("parts", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), parts.alias("parts"))
        .where(F.col("id").isNotNull() & F.col("parts").isNotNull() & ~unfit)
        .withColumn("parts", F.transform("parts", lambda x: F.floor(x * scale).cast("double")))
    )


def top_k(queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The `k` candidates of highest inner product for every query: query_id, rank, vec_id, score.

    Both inputs hold `id` and `parts` (whole numbers as doubles). A candidate with the query's
    own id takes no part. Ties go to the smaller id; with fewer than `k` candidates all are
    returned. Repeated candidate rows each count; a repeated query row counts once. Missing
    trailing components count as 0. Empty inputs give no rows. `candidates` must come from files, or
    in another order that a repeated task keeps.
    """
    queries = queries.dropDuplicates(["id", "parts"])
    query_blocks = max(1, -(-queries.count() // block_rows))
    candidate_blocks = max(1, -(-candidates.count() // block_rows))

    def dealt(df: DataFrame, turn: Column, own: int, other: int) -> DataFrame:
        # Copy each row to every partner block. Both numbers have one type, as equal ones of two types hash apart.
        block = F.pmod(turn, F.lit(own)).cast("int")
        partner = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        return df.select("id", "parts", block.alias("own"), partner.alias("other"))

    # Distinct queries come out of a shuffle in any order, so a hash deals them. Candidates, which may repeat, are dealt in turn.
    left = dealt(queries, F.xxhash64("id", "parts"), query_blocks, candidate_blocks)
    right = dealt(candidates, F.monotonically_increasing_id(), candidate_blocks, query_blocks)
    left, right = left.withColumnsRenamed({"own": "q", "other": "c"}), right.withColumnsRenamed({"own": "c", "other": "q"})
    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(
        lambda a, b: _search_block(a, b, k), FOUND
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _columns(parts: pd.Series, width: int) -> np.ndarray:
    """Components as rows of a (width, vectors) array, padded with 0."""
    out = np.zeros((len(parts), width))
    for i, p in enumerate(parts):
        out[i, : len(p)] = p
    return np.ascontiguousarray(out.T)


def _search_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    if queries.empty or candidates.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    width = max(map(len, [*queries["parts"], *candidates["parts"]]), default=0)
    q, c = _columns(queries["parts"], width), _columns(candidates["parts"], width)
    if width * np.abs(q).max(initial=0) * np.abs(c).max(initial=0) >= 2.0**52:
        # Doubles would round such sums; whole numbers of any size don't.
        q, c = (np.array([[int(x) for x in row] for row in m], object) for m in (q, c))
    # Dimensions with the most mass first, so that the bounds tighten early.
    by_mass = np.argsort(-(c.astype(float) ** 2).sum(axis=1), kind="stable")
    q, c = q[by_mass], c[by_mass]
    steps = range(0, width, BLOCK_DIMENSIONS)
    rest = [(_norms(q[s + BLOCK_DIMENSIONS :]), _norms(c[s + BLOCK_DIMENSIONS :])) for s in steps]
    ids = candidates["id"].to_numpy()
    best = [_search_one(i, q[:, n], c, ids, rest, n, k) for n, i in enumerate(queries["id"])]
    return pd.concat(best, ignore_index=True)


def _norms(parts: np.ndarray) -> np.ndarray:
    # The margin covers the rounding of the square roots.
    return np.sqrt((parts.astype(float) ** 2).sum(axis=0)) * (1 + 1e-9)


def _search_one(query_id, query, columns, ids, rest, n, k) -> pd.DataFrame:
    alive = np.flatnonzero(ids != query_id)
    score = np.zeros(len(alive), columns.dtype)
    for step, (query_norms, norms) in enumerate(rest):
        block = slice(step * BLOCK_DIMENSIONS, (step + 1) * BLOCK_DIMENSIONS)
        score = score + query[block] @ (columns[block] if len(alive) == columns.shape[1] else columns[block][:, alive])
        if len(alive) > k:
            slack = query_norms[n] * norms[alive]
            known = score.astype(float)
            worst = np.partition(known - slack, len(alive) - k)[len(alive) - k]
            keep = known + slack >= worst - 1e-9 * abs(worst)
            alive, score = alive[keep], score[keep]
    order = np.lexsort((ids[alive], -score.astype(float) if score.dtype != object else -score))[:k]
    limit = 2**63 - 1
    return pd.DataFrame({
        "query_id": query_id,
        "vec_id": ids[alive][order],
        "score": [max(-limit - 1, min(limit, int(s))) for s in score[order]],
    }).astype("int64")
