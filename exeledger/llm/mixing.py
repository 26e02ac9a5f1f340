"""Mix sources to target weights by weighted fair queueing.

Every source's documents stand in a shuffled queue. A document's virtual finish time is the
number of its source's words up to its end, divided by the source's target. Served in the
order of these times, every source advances in proportion to its target, and as the targets
sum to the budget, the budget is used up exactly at time 1. A source whose target exceeds its
size starts its queue again. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exeledger.llm.words import count_words
from exeledger.session import saved

MAX_REPEATS = 3
#: Parts of each source's queue; each fits a task even if the source is a third of a large corpus.
SLICES = 4096
_SIZE, _TURN, _SLICE = "__mix_size", "__mix_turn", "__mix_slice"


def measured(docs: DataFrame) -> DataFrame:
    """`docs` with each document's number of words and its place in the shuffled queue.

    Column names that begin with `__mix_` are reserved. A null text has no words.
    """
    turn = F.xxhash64("doc_id", "text")
    return docs.withColumns({_SIZE: count_words(F.col("text")), _TURN: turn, _SLICE: F.pmod(turn, F.lit(SLICES))})


def numbered(rows: DataFrame, key: str, number: str) -> DataFrame:
    """Number `rows` from 0 in the order of `key`, nulls last, with no task that sees all rows.

    Rows are sorted into ranges; the few range sizes tell where each range's numbers begin.
    """
    order = F.col(key).asc_nulls_last()
    ranges = saved(
        rows.repartitionByRange(order).sortWithinPartitions(order).withColumn("__range", F.spark_partition_id()), "ranges"
    )
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("__range").agg(F.count("*").alias("n")).select(
        "__range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start")
    )
    within = F.row_number().over(Window.partitionBy("__range").orderBy(order))
    return ranges.withColumn("__within", within).join(F.broadcast(starts), "__range").withColumn(
        number, F.col("__start") + F.col("__within") - 1
    ).drop("__range", "__start", "__within")


def targets(sources: DataFrame, budget: int, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add `target`: each source's share of `budget` by `weight`, at most `max_repeats` times its `size`.

    What a source can't take is shared among the others by weight, again until none is above
    its limit. Each pass reads back two sums.
    """
    limit = F.col("size") * max_repeats
    level, full = 0.0, -1
    while True:
        at_limit = limit <= F.col("weight") * level
        sums = sources.agg(
            F.count_if(at_limit).alias("full"),
            F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0)).alias("taken"),
            F.coalesce(F.sum(F.when(~at_limit, F.col("weight"))), F.lit(0)).alias("weight"),
        ).first()
        if sums["full"] == full or not sums["weight"]:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(float(level))))
        full = sums["full"]
        level = max(level, (budget - sums["taken"]) / sums["weight"])


def mix(queue: DataFrame, sources: DataFrame) -> DataFrame:
    """Serve `queue` (of `measured`) to the targets of `sources` (source, size, target).

    Adds source_size, target, taken (words the mix takes of the document, repeats counted) and
    virtual_finish (of the first pass; null where the source has no target). The document at
    which a source reaches its target is taken in part. Documents of a null source form a
    source. A queue is split into slices that are summed first, so no task holds a whole source.
    """
    by_slice = queue.groupBy("source", _SLICE).agg(F.sum(_SIZE).alias("__mix_words"))
    before = Window.partitionBy("source").orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    starts = by_slice.select(
        F.col("source").alias("__mix_source"),
        F.col(_SLICE).alias("__mix_slice_of"),
        F.coalesce(F.sum("__mix_words").over(before), F.lit(0)).alias("__mix_before"),
    )
    shares = sources.select(F.col("source").alias("__mix_of"), F.col("size").alias("source_size"), "target")
    offsets = starts.join(shares, F.col("__mix_source").eqNullSafe(F.col("__mix_of"))).drop("__mix_of")
    order = Window.partitionBy("source", _SLICE).orderBy(_TURN, "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    served = (
        queue.drop("source_size", "target", "taken", "virtual_finish")
        .withColumn("__mix_end", F.sum(_SIZE).over(order))
        .join(
            offsets,
            F.col("source").eqNullSafe(F.col("__mix_source")) & (F.col(_SLICE) == F.col("__mix_slice_of")),
        )
        .withColumn("__mix_end", F.col("__mix_end") + F.col("__mix_before"))
    )
    return served.withColumns({
        "taken": _taken(F.col("__mix_end") - F.col(_SIZE), F.col(_SIZE)),
        "virtual_finish": F.try_divide(F.col("__mix_end").cast("double"), F.col("target")),
    }).drop("__mix_source", "__mix_slice_of", "__mix_before", "__mix_end")


def _taken(start: Column, size: Column) -> Column:
    """Words served of a document that begins `start` words into its queue, over all passes."""
    wanted = F.round("target").cast("long") - start
    return sum(
        F.greatest(F.lit(0), F.least(size, wanted - F.col("source_size") * p)) for p in range(MAX_REPEATS)
    ).cast("long")


def source_sizes(queue: DataFrame) -> DataFrame:
    return queue.groupBy("source").agg(F.sum(_SIZE).alias("size"))


def with_cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to `cycle`, repeating over the sources in code point order, null last."""
    return numbered(sources, "source", "position").withColumn("weight", F.col("position") % cycle + 1).drop("position")


def planned(queue: DataFrame) -> DataFrame:
    """The sources of `queue` with their targets under cyclic weights and a budget of all words."""
    sources = saved(with_cyclic_weights(source_sizes(queue)), "sources")
    budget = sources.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    return targets(sources, budget)


def words_of_document() -> Column:
    """The size that `measured` found."""
    return F.col(_SIZE)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """`docs` with every row repeated as often as the mix takes it, to the nearest whole document.

    Documents without words cost nothing and stay once.
    """
    # The row travels as one column, so its names can't clash with those of the mix.
    row = docs.select(F.struct("*").alias("__mix_row"), "doc_id", "source", "text")
    queue = measured(row).drop("text")
    passes = F.round(F.col("taken") / F.greatest(F.col(_SIZE), F.lit(1))).cast("int")
    times = F.when(F.col(_SIZE) == 0, 1).otherwise(passes)
    copies = F.explode(F.array_repeat(F.lit(0), times))
    return mix(queue, planned(queue)).withColumn("__mix_copy", copies).select("__mix_row.*")
