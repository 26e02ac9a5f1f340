"""K-means over whole-number vectors, with zone maps along a space-filling curve.

Vectors are sorted along a Hilbert curve through the dimensions that vary most and packed into
blocks, each with the least and greatest value of every dimension. The distances from a centroid to
the nearest and farthest corner of that box bound the distances to all of the block's vectors, so
only centroids that may be nearest to one of them are compared with them, all at once. The packed
blocks are stored once and read in every round. All sums are exact, so results do not depend on how
the work is split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exeledger.session import saved

BLOCK_ROWS = 512
#: Dimensions and bits of each that the curve runs through: their product fits a long.
CURVE_AXES = 15
CURVE_BITS = 4
#: Scaled components are limited to this size, which keeps every distance in 64 bits.
LARGEST = 2**27
#: Whole numbers up to 2^53 are exact as doubles, and so are distances of such components.
EXACT_IN_DOUBLE = 2**20

BLOCKS = "ids binary, parts binary, low binary, high binary"


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, width: int, scale: int = 256) -> DataFrame:
    """`id` and `parts`: floor(scale * x) of every component, taken as double.

    Vectors without an id, of another width than `width`, or with a null, NaN or infinite component
    are left out. Larger components than 2^27 after scaling count as 2^27.
    """
    unfit = F.exists("parts", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    limited = F.transform(
        "parts", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("int")
    )
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("parts"))
        .where(F.col("id").isNotNull() & (F.size("parts") == width) & ~unfit)
        .select("id", limited.alias("parts"))
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of every row of `cells`, whole numbers below 2^bits, on a Hilbert curve.

    Turns coordinates into the index one bit plane after the other, for all rows at once.
    """
    axes = list(np.asarray(cells, np.int64).T.copy())
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            is_set = (axis >> bit) & 1 == 1
            swap = np.where(is_set, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(is_set, below, swap)
            if i:
                axes[i] ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ turned) >> bit) & 1
    return index


def packed_blocks(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """`vectors` (id, parts, of one width) in curve order, packed into stored blocks with their boxes."""
    spread = vectors.mapInPandas(_moments, "axis int, n long, total double, squares double")
    spread = spread.groupBy("axis").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares"))).orderBy("axis").collect()
    mean = np.array([r["total"] / r["n"] for r in spread])
    deviation = np.sqrt(np.maximum([r["squares"] / r["n"] for r in spread] - mean**2, 0))
    axes = np.argsort(-deviation, kind="stable")[:CURVE_AXES]

    @F.pandas_udf("long")
    def place(parts: pd.Series) -> pd.Series:
        # Two deviations to each side of the mean hold most values; those beyond share the outer cells.
        apart = (_matrix(parts)[:, axes] - mean[axes]) / np.maximum(deviation[axes], 1e-9)
        cells = np.clip((apart + 2) / 4 * 2**CURVE_BITS, 0, 2**CURVE_BITS - 1).astype(np.int64)
        return pd.Series(hilbert_index(cells, CURVE_BITS))

    # The id parts vectors that are equal.
    ordered = vectors.withColumn("place", place("parts")).repartitionByRange("place", "id")
    return saved(
        ordered.sortWithinPartitions("place", "id")
        .select("id", "parts")
        .mapInPandas(lambda batches: _packed(batches, block_rows), BLOCKS),
        "blocks",
    )


def _matrix(parts: pd.Series) -> np.ndarray:
    return np.stack(parts.to_numpy()).astype(np.int64) if len(parts) else np.empty((0, 0), np.int64)


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            x = _matrix(batch["parts"]).astype(float)
            yield pd.DataFrame(
                {"axis": range(x.shape[1]), "n": len(x), "total": x.sum(axis=0), "squares": (x**2).sum(axis=0)}
            )


def _packed(batches: Iterator[pd.DataFrame], block_rows: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        blocks = [batch.iloc[at : at + block_rows] for at in range(0, len(batch), block_rows)]
        parts = [_matrix(b["parts"]).astype(np.int32) for b in blocks]
        yield pd.DataFrame({
            "ids": [b["id"].to_numpy(np.int64).tobytes() for b in blocks],
            "parts": [p.tobytes() for p in parts],
            "low": [p.min(axis=0).tobytes() for p in parts],
            "high": [p.max(axis=0).tobytes() for p in parts],
        })


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector in the box from `low` to `high`."""
    nearest = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((nearest**2).sum(axis=1) <= (farthest**2).sum(axis=1).min())


def _assigned(batches: Iterator[pd.DataFrame], centroids: np.ndarray) -> Iterator[tuple]:
    """For each block its ids, its vectors, and their nearest centroids with the squared distances."""
    width = centroids.shape[1]
    for batch in batches:
        for block in batch.itertuples():
            vectors = np.frombuffer(block.parts, np.int32).reshape(-1, width).astype(np.int64)
            low, high = (np.frombuffer(side, np.int32).astype(np.int64) for side in (block.low, block.high))
            near = candidates(low, high, centroids)
            distances = _distances(vectors, centroids[near])
            best = distances.argmin(axis=1)
            yield np.frombuffer(block.ids, np.int64), vectors, near[best], distances[np.arange(len(best)), best]


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, exactly."""
    if max(np.abs(vectors).max(), np.abs(centroids).max()) ** 2 * vectors.shape[1] * 4 < EXACT_IN_DOUBLE**2:
        x, c = vectors.astype(float), centroids.astype(float)
        return ((x**2).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c**2).sum(axis=1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The `k` vectors with the smallest hash of seed and id, in that order; all, if there are fewer."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    return np.array([r["parts"] for r in vectors.orderBy(order, "parts").limit(k).collect()], np.int64)


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of the mean of each one's vectors. Those without any stay."""
    k, width = centroids.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last column counts the vectors.
        total = np.zeros((k, width + 1), np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids):
            order = np.argsort(cluster, kind="stable")
            found, starts = np.unique(cluster[order], return_index=True)
            total[found, :-1] += np.add.reduceat(vectors[order], starts, axis=0)
            total[found, -1] += np.diff([*starts, len(order)])
        used = np.flatnonzero(total[:, -1])
        yield pd.DataFrame({
            "cluster": np.repeat(used, width + 1),
            "axis": np.tile(np.arange(width + 1), len(used)),
            "total": total[used].ravel(),
        })

    summed = blocks.mapInPandas(sums, "cluster int, axis int, total long").groupBy("cluster", "axis").agg(F.sum("total"))
    total = np.zeros((k, width + 1), np.int64)
    for cluster, axis, value in summed.collect():
        total[cluster, axis] = value
    return np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), centroids)


def clustered(vectors: DataFrame, k: int, rounds: int, seed: int = 0) -> DataFrame:
    """Cluster `vectors` (id, parts, of one width) around `k` centroids in `rounds` rounds.

    Returns id, cluster, distance (squared, to the centroid), cluster_inertia and inertia (distances
    summed over the cluster and over all) and centroid (an array) for every row. Ties go to the centroid of the
    smaller number. Repeated rows each count; an empty table gives no rows. Only centroids and their
    sums, whose number does not depend on the data, reach the driver.
    """
    spark = vectors.sparkSession
    vectors = saved(vectors, "vectors")
    centroids = first_centroids(vectors, k, seed)
    result = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not len(centroids):
        return spark.createDataFrame([], result)
    blocks = packed_blocks(vectors)
    for _ in range(rounds):
        centroids = moved(blocks, centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, _, cluster, distance in _assigned(batches, centroids):
            yield pd.DataFrame({"id": ids, "cluster": cluster, "distance": distance})

    assigned = saved(blocks.mapInPandas(assign, "id long, cluster int, distance long"), "assigned")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = [(c, i, sum(inertia.values()), centroids[c].tolist()) for c, i in inertia.items()]
    named = spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(named), "cluster").select("id", "cluster", "distance", *named.columns[1:])


def digest(centroid: Column) -> Column:
    """Lower-case hex SHA-256 of a centroid's components, as decimal numbers joined by commas."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ",").cast("binary"), 256)
