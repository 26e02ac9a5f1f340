"""The history of each file's contents, from the log of all downloads.

A version is an unbroken run of downloads with identical bytes. A few URLs have a large share of all
downloads, so runs are found within each hour of a URL, and one row for each hour tells which runs go on in
the next and how many versions came before. Bodies are reduced to a digest and their facts next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved
from .pe import architecture, inspect_pe

HOUR_MICROS = 3_600_000_000
_FACTS = ("n_bytes", "size", "architecture", "number_of_imports", "number_of_exports")


def _digests(fetch_log: DataFrame) -> DataFrame:
    """Each successful download with its body's digest and facts: url, fetched_at, fetch_id, digest and `_FACTS`."""
    content = F.coalesce("content", F.lit(bytearray()))
    bodies = fetch_log.where(F.col("http_status") == 200).select(
        "url", "fetched_at", "fetch_id", F.sha2(content, 256).alias("digest"),
        F.octet_length(content).cast("long").alias("n_bytes"), "content",
    )
    return inspect_pe(bodies).select(
        "url", "fetched_at", "fetch_id", "digest", "n_bytes",
        F.col("size_of_image").alias("size"),
        architecture(F.col("machine")).alias("architecture"),
        F.col("n_imports").alias("number_of_imports"),
        F.col("n_exports").alias("number_of_exports"),
    )


def file_versions(fetch_log: DataFrame) -> DataFrame:
    """One row per URL and version: url, version (from 1), first_at, last_at, downloads, n_bytes and the image's facts.

    Failed attempts don't end a version; content that comes back after other content is a new one. The facts
    are null for content that is not a PE image. The runs found within hours are saved, so bodies are read once.
    """
    hour = F.floor(F.unix_micros("fetched_at") / HOUR_MICROS)
    downloads = _digests(fetch_log).withColumn("hour", hour)
    in_hour = Window.partitionBy("url", "hour").orderBy("fetched_at", "fetch_id")
    changed = ~F.lag("digest").over(in_hour).eqNullSafe(F.col("digest"))
    runs = (
        downloads.withColumn("changed", changed.cast("long"))
        # The first run of an hour is 1.
        .withColumn("run", F.sum("changed").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("url", "hour", "run")
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            F.count(F.lit(1)).alias("downloads"),
            F.first(F.struct("digest", *_FACTS)).alias("content"),
        )
    )
    runs = saved(runs, "content-runs")
    by_hour = Window.partitionBy("url").orderBy("hour")
    goes_on = F.coalesce(F.lag("last").over(by_hour) == F.col("first"), F.lit(False)).cast("long")
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        runs.groupBy("url", "hour")
        .agg(
            F.max("run").alias("runs"),
            F.min_by("content.digest", "run").alias("first"),
            F.max_by("content.digest", "run").alias("last"),
        )
        .withColumn("goes_on", goes_on)
        .withColumn("before", F.coalesce(F.sum(F.col("runs") - F.col("goes_on")).over(earlier), F.lit(0)) - F.col("goes_on"))
        .select("url", "hour", "before")
    )
    return (
        runs.join(hours, ["url", "hour"])
        .groupBy("url", (F.col("before") + F.col("run")).cast("int").alias("version"))
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("downloads").alias("downloads"),
            F.first("content").alias("content"),
        )
        .select("url", "version", "first_at", "last_at", "downloads", *(f"content.{name}" for name in _FACTS))
    )
