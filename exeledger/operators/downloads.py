"""Download attempts: which one counts for a URL, and what its body holds.

The download log can hold many attempts per URL (retries, re-queues), and a few
URLs attract most of them. The latest attempt is therefore found with a
grouped ``max`` over a small struct, which Spark combines map-side before the
shuffle, so a hot URL costs one partial row per input partition rather than a
skewed sort. File bodies never cross a shuffle: PE facts are read next to the
scan and only the small facts travel to the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .pe import inspect_pe
from .pe_arrow import with_pe_facts


def latest_attempts(fetch_log: DataFrame, *more: str) -> DataFrame:
    """One row per url: its latest attempt by greatest fetched_at, then fetch_id.

    Columns: url, fetch_id, fetched_at, http_status, error, rel_path and `more`, which must be small.
    """
    latest = F.max(
        F.struct(
            F.col("fetched_at"),
            F.col("fetch_id"),
            F.col("http_status"),
            F.col("error"),
            F.col("rel_path"),
            *more,
        )
    ).alias("l")
    return fetch_log.groupBy("url").agg(latest).select("url", "l.*")


def successful_bodies(fetch_log: DataFrame) -> DataFrame:
    """Attempts with status 200 and a body: the only ones worth inspecting."""
    return fetch_log.where((F.col("http_status") == 200) & F.col("content").isNotNull())


def body_facts(fetch_log: DataFrame) -> DataFrame:
    """PE facts and body length of every successful attempt, keyed by fetch_id.

    Columns: fetch_id, n_bytes, valid, machine, size_of_image, n_imports, n_exports.
    The body itself is dropped here, before any shuffle.
    """
    bodies = successful_bodies(fetch_log).select("fetch_id", "content")
    return inspect_pe(bodies).select(
        "fetch_id",
        F.octet_length("content").cast("long").alias("n_bytes"),
        "valid",
        "machine",
        "size_of_image",
        "n_imports",
        "n_exports",
    )


def attempts_with_facts(fetch_log: DataFrame) -> DataFrame:
    """Every attempt with the PE facts and length of its body, body dropped.

    Columns: url, fetch_id, fetched_at, http_status, error, rel_path, n_bytes,
    valid, machine, size_of_image, n_imports, n_exports. One pass over the log serves all
    attempts. Only bodies of attempts with status 200 go through the PE reader; the others
    get null facts.
    """
    ok = F.col("http_status") == 200
    attempts = fetch_log.select(
        "url",
        "fetch_id",
        "fetched_at",
        "http_status",
        "error",
        "rel_path",
        F.when(ok, F.coalesce(F.octet_length("content"), F.lit(0))).cast("long").alias("n_bytes"),
        F.when(ok, F.col("content")).alias("content"),
    )
    return with_pe_facts(attempts)


_LATEST_FIELDS = (
    "fetched_at",
    "fetch_id",
    "http_status",
    "error",
    "rel_path",
    "n_bytes",
    "valid",
    "machine",
    "size_of_image",
    "n_imports",
    "n_exports",
)


def latest_with_facts(fetch_log: DataFrame, key: Column | None = None, key_name: str = "url") -> DataFrame:
    """Latest attempt per key (url by default) with the PE facts of its body.

    Facts are read for every attempt next to the scan, then a single grouped
    ``max`` over (fetched_at, fetch_id, ...) keeps the latest: one shuffle of
    small rows, combined map-side, and no join back to the log. Rows whose
    key is null are dropped.
    """
    key = F.col("url") if key is None else key
    facts = attempts_with_facts(fetch_log).withColumn("__key", key).where(F.col("__key").isNotNull())
    latest = F.max(F.struct(*[F.col(c) for c in _LATEST_FIELDS])).alias("l")
    return facts.groupBy(F.col("__key").alias(key_name)).agg(latest).select(key_name, "l.*")


def download_filter(fetch_log: DataFrame) -> DataFrame:
    """URLs whose latest attempt returned exactly 200: url, fetch_id, n_bytes."""
    ok = latest_attempts(fetch_log).where(F.col("http_status") == 200).select("url", "fetch_id")
    sizes = fetch_log.where(F.col("http_status") == 200).select(
        "fetch_id", F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("n_bytes")
    )
    return ok.join(sizes, "fetch_id").select("url", "fetch_id", "n_bytes")


def parse_failures(fetch_log: DataFrame) -> DataFrame:
    """Successful attempts whose body is not a valid PE image: fetch_id, url, n_bytes."""
    bodies = successful_bodies(fetch_log).select("fetch_id", "url", "content")
    return (
        inspect_pe(bodies)
        .where(~F.col("valid"))
        .select("fetch_id", "url", F.octet_length("content").cast("long").alias("n_bytes"))
    )


# Parts that every URL's attempts are dealt into for a join, so that a URL with a
# large share of the log is not one task.
URL_PARTS = 32


def retry_after_failure(fetch_log: DataFrame) -> DataFrame:
    """URLs whose first attempt failed and which later succeeded.

    Columns: url, failures_before, first_attempt_at, first_success_at. The
    first attempt and the first success are struct minima of one grouped
    aggregate; failures before the first success are counted after joining
    the attempts back to those candidates. For that join each URL's attempts are
    dealt into :data:`URL_PARTS` parts and each candidate is repeated for every
    part. The count afterwards is combined map-side.
    """
    key = F.struct("fetched_at", "fetch_id")
    ok = F.col("http_status") == 200
    per_url = fetch_log.groupBy("url").agg(
        F.min(F.struct(key.alias("k"), F.coalesce(ok, F.lit(False)).alias("ok"))).alias("first"),
        F.min(F.when(ok, key)).alias("first_ok"),
    )
    candidates = per_url.where(~F.col("first.ok") & F.col("first_ok").isNotNull()).select(
        "url",
        F.col("first.k.fetched_at").alias("first_attempt_at"),
        F.col("first_ok"),
        F.explode(F.sequence(F.lit(0), F.lit(URL_PARTS - 1))).alias("part"),
    )
    part = F.coalesce(F.pmod("fetch_id", F.lit(URL_PARTS)), F.lit(0)).cast("int")
    matched = fetch_log.select("url", key.alias("k"), part.alias("part")).join(candidates, ["url", "part"])
    return (
        matched.groupBy("url", "first_attempt_at", "first_ok")
        .agg(F.count_if(F.col("k") < F.col("first_ok")).alias("failures_before"))
        .select(
            "url",
            "failures_before",
            "first_attempt_at",
            F.col("first_ok.fetched_at").alias("first_success_at"),
        )
    )
