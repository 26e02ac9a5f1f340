"""Leave out rows that surely have no partner in a join, before they are moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25


def possibly_in(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Drop `rows` whose `column` (a hash) surely isn't among `wanted`, before they are moved.

    Some other rows pass, the more the larger `wanted` is; an inner join has to follow (Spark would
    move a semi join to before this one).
    """
    return marked(rows, column, wanted, "inner").where("__possible").drop("__possible")


def marked(rows: DataFrame, column: str, wanted: DataFrame, how: str = "left") -> DataFrame:
    """Add `__possible`: false where `column` (a hash) surely isn't among `wanted`.

    `wanted` is reduced to a bitmap of fixed size, so it can be sent to every task.
    """
    place = F.pmod(F.col(column), F.lit(FILTER_BITS))
    bits = (
        wanted.select(place.alias("place"))
        .groupBy((F.col("place") / 64).cast("int").alias("__word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("__bits"))
    )
    bit = F.expr(f"shiftleft(1L, cast(pmod(`{column}`, {FILTER_BITS}) % 64 as int))")
    found = F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False))
    return (
        rows.join(F.broadcast(bits), (place / 64).cast("int") == F.col("__word"), how)
        .withColumn("__possible", found)
        .drop("__word", "__bits")
    )
