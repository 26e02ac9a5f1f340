"""Nearest neighbours by inner product: a block matrix join on vectors shortened to single bytes.

Queries and candidates are dealt into blocks, and every query block meets every candidate block in
one task. There, products of byte-sized codes give all inner products of a tile at once, and the
parts that rounding cut off bound how far each may be from the truth. Only pairs that may still be
among a query's nearest are computed again from the original vectors; a heap for each query keeps
the best, which raise the bar for the tiles after. So no neighbour is lost.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exeledger.session import saved

BLOCK_ROWS = 8192
#: Queries and candidates of a tile.
TILE = 1024
CODE = 127
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """`id` and `parts`, an array of doubles, of every vector that can be compared.

    Vectors without an id, and those that are null, zero or hold a null, NaN or infinite component,
    are left out.
    """
    unfit = F.exists("parts", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("parts"))
        .where(F.col("id").isNotNull() & F.col("parts").isNotNull() & ~unfit)
        .where(F.exists("parts", lambda x: x != 0))
    )


def nearest(queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The `k` rows of `vectors` with the largest inner product for every query: query_id, rank, vec_id, score.

    Both inputs hold `id` and `parts` (see `usable`). A row with the query's own id takes no part.
    Ties go to the smaller id; with fewer than `k` candidates all are returned. Repeated rows count
    once. Missing trailing components count as 0. Scores are sums in double precision, in the order
    of the components. Empty inputs give no rows.
    """
    queries, vectors = (saved(df.distinct(), name) for df, name in ((queries, "queries"), (vectors, "candidates")))
    query_blocks, vector_blocks = (max(1, -(-df.count() // block_rows)) for df in (queries, vectors))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, partners: int) -> DataFrame:
        """Each row in the block that it always falls into, once for every block it has to meet."""
        # Both numbers have one type, as equal ones of two types hash apart.
        block = F.pmod(F.xxhash64("id", "parts"), F.lit(blocks)).cast("int")
        return df.select("id", "parts", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(partners - 1))).alias(other))

    left = dealt(queries, "q", query_blocks, "v", vector_blocks).groupBy("q", "v")
    right = dealt(vectors, "v", vector_blocks, "q", query_blocks).groupBy("q", "v")
    found = left.cogroup(right).applyInPandas(lambda q, v: _search(q, v, k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(parts: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(parts), width))
    for row, p in zip(out, parts):
        row[: len(p)] = p
    return out


def shortened(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of one byte, the scale of each vector, and the lengths of what the codes hold and of what they lack."""
    scale = np.abs(vectors).max(axis=1, initial=0, keepdims=True) / CODE
    codes = np.rint(np.divide(vectors, scale, out=np.zeros_like(vectors), where=scale > 0)).astype(np.int8)
    held = codes * scale
    return codes, scale[:, 0], np.linalg.norm(held, axis=1), np.linalg.norm(vectors - held, axis=1)


def bounds(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of every pair of two `shortened` sets."""
    (codes_a, scale_a, held_a, lack_a), (codes_b, scale_b, held_b, lack_b) = a, b
    # Sums of products of codes stay exact in single precision up to a thousand dimensions.
    kind = np.float32 if codes_a.shape[1] * CODE**2 < 2**24 else np.float64
    product = (codes_a.astype(kind) @ codes_b.astype(kind).T) * scale_a[:, None] * scale_b
    error = np.outer(held_a, lack_b) + np.outer(lack_a, held_b + lack_b)
    # The margin covers the rounding of these sums.
    error += 1e-9 * np.outer(held_a + lack_a, held_b + lack_b)
    return product - error, product + error


def products(a: np.ndarray, b: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Inner products of `a[rows]` and `b[columns]`, each summed in the same order, so equal vectors tie."""
    total = np.zeros(len(rows))
    for x, y in zip(a.T, b.T):
        total += x[rows] * y[columns]
    return total


def _search(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The `k` best of one block for each query of another."""
    # Of equal vectors, only those of the smallest ids can be among the best: one more than k, as one may be the query.
    vectors = vectors.assign(value=[p.tobytes() for p in vectors["parts"]]).sort_values("id")
    vectors = vectors.groupby("value", sort=False).head(k + 1)
    width = max(map(len, [*queries["parts"], *vectors["parts"]]), default=0)
    best = []
    for at in range(0, len(queries), TILE):
        some = queries.iloc[at : at + TILE]
        heaps = _best_of(some["id"].to_numpy(), _matrix(some["parts"], width), vectors, k)
        best += [(i, -vec_id, score) for i, heap in zip(some["id"], heaps) for score, vec_id in heap]
    return pd.DataFrame(best, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": float})


def _best_of(ids: np.ndarray, queries: np.ndarray, vectors: pd.DataFrame, k: int) -> list[list[tuple[float, int]]]:
    """For each query a heap of (score, negative id) with its `k` best vectors, one tile after the other."""
    short = shortened(queries)
    heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
    bar = np.full(len(ids), -np.inf)
    for at in range(0, len(vectors), TILE):
        tile = vectors.iloc[at : at + TILE]
        tile_ids, parts = tile["id"].to_numpy(), _matrix(tile["parts"], queries.shape[1])
        least, most = bounds(short, shortened(parts))
        own = ids[:, None] == tile_ids
        least[own] = most[own] = -np.inf
        if len(tile) >= k:
            bar = np.maximum(bar, np.partition(least, len(tile) - k, axis=1)[:, len(tile) - k])
        rows, columns = np.nonzero((most >= bar[:, None]) & ~own)
        scores = products(queries, parts, rows, columns)
        for row, score, vec_id in zip(rows.tolist(), scores.tolist(), (-tile_ids[columns]).tolist()):
            heap = heaps[row]
            if len(heap) < k:
                heapq.heappush(heap, (score, vec_id))
            elif heap[0] < (score, vec_id):
                heapq.heapreplace(heap, (score, vec_id))
        bar = np.maximum(bar, [heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    return heaps
