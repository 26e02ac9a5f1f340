"""Link similar items that share a bucket, and find the groups that links connect.

Comparing all items of a bucket with each other grows with the square of its size. Here each
item is first compared with one leader of its bucket only, then with another. Items that the
links found connect need no further comparison, so what is left are pairs between different
groups of a bucket. No pair of items that share a bucket stays unconnected if they are similar.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exeledger.session import remove_saved, saved

#: Leaders of a bucket that its items are compared with before other pairs are.
LEADERS = 2


def connected(
    buckets: DataFrame,
    sketched: Callable[[DataFrame], DataFrame],
    similar: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Groups of items connected by similarity: id and component, the group's smallest id.

    `buckets` holds bucket and id, each once; most buckets hold one item and end here. For the others,
    `sketched` adds to rows with an id bits, a 64-bit sketch of the item, its size, and apart. Items whose
    sketches differ in more bits than apart of either, or whose sizes differ by more than half of it, can't
    be similar and aren't paired. `similar`
    takes pairs (a, b) and returns those that are links. Items in no link, and the smallest of each group, have
    no row.
    """

    def near(a: str, b: str) -> Column:
        apart = F.least(*(F.col(i.replace("bits", "apart")) for i in (a, b)))
        longer = F.abs(F.col(a.replace("bits", "size")) - F.col(b.replace("bits", "size")))
        return (2 * longer <= apart) & (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= apart)

    bucket = Window.partitionBy("bucket")
    crowded = saved(
        buckets.withColumns({"least": F.min("id").over(bucket), "most": F.max("id").over(bucket)})
        .where("least < most")
        .select("bucket", "id"),
        "buckets",
    )
    shared, crowded = crowded, saved(sketched(crowded), "sketched")
    remove_saved(shared)
    groups, links = crowded.select("id", F.col("id").alias("component")).limit(0), None
    for turn in range(LEADERS + 1):
        grouped = crowded.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
        mixed = grouped.withColumns({"least": F.min("group").over(bucket), "most": F.max("group").over(bucket)}).where(
            "least < most"
        )
        if turn < LEADERS:
            item = F.struct(F.xxhash64(F.lit(turn), "id"), F.col("id").alias("id"), F.col("group").alias("group"), "bits", "size", "apart")
            met = mixed.withColumn("leader", F.min(item).over(bucket)).where("group != leader.group")
            met = met.where(near("bits", "leader.bits"))
            pairs = met.select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b"))
        else:
            left, right = (
                mixed.select("bucket", F.col("id").alias(i), *(F.col(c).alias(f"{c}_{i}") for c in ("group", "bits", "size", "apart")))
                for i in ("a", "b")
            )
            pairs = left.join(right, "bucket").where(F.expr("group_a != group_b and a < b") & near("bits_a", "bits_b"))
        found = saved(similar(pairs.select("a", "b").distinct()), "links")
        links = links.unionByName(found) if links else found
        groups = components(links)
    return groups


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): id and component, for every id but each component's smallest.

    Every node points its larger, then its smaller neighbours to the smallest one it knows, until
    all point to the component's smallest. Only a checksum of the links reaches the driver.
    """
    links, before, previous = links.select("a", "b"), None, None
    while True:
        links = saved(_pointed(_pointed(links, larger=True), larger=False), "components")
        if previous is not None:
            remove_saved(previous)
        previous = links
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("b").alias("id"), F.col("a").alias("component"))
        before = now


def _pointed(links: DataFrame, larger: bool) -> DataFrame:
    """Links (a < b) from each node's larger or not larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    near = both.where("b > a" if larger else "b < a").join(smallest, "a").select(F.col("least").alias("to"), "b")
    if not larger:
        near = near.unionByName(smallest.select(F.col("least").alias("to"), F.col("a").alias("b")))
    return near.where("to < b").select(F.col("to").alias("a"), "b").distinct()
