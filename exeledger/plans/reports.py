"""Reports over the queue, the download log and the catalog.

Each report is an aggregate that Spark combines map-side before its shuffle,
so hot keys (one path is a tenth of the queue) cost one partial row per input
partition. Top-k reports keep only the k rows they report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ..functions.paths import is_valid_path, malicious_label, strip_base, unsafe_reason
from ..operators.downloads import body_facts, latest_attempts
from ..operators.ingest import metadata_records
from ..operators.pe_arrow import imported_dlls, with_body_value
from ..operators.pe_details import SECTIONS, import_hash, section_entropies
from ..schemas import MACHINE_AMD64, MACHINE_I386

MAX_SIGNED_INT32 = 2**31 - 1
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


COMPARED_COLUMNS = (
    "size",
    "type",
    "architecture",
    "number_of_imports",
    "number_of_exports",
    "malicious_type",
)


def catalog_drift(catalog: DataFrame, fresh: DataFrame) -> DataFrame:
    """Catalog rows whose stored values differ from the fresh metadata of their path."""
    f = fresh.select(*[F.col(c).alias("f_" + c) for c in ("path",) + COMPARED_COLUMNS])
    joined = catalog.join(f, catalog["path"] == f["f_path"])
    diffs = F.array_compact(
        F.array(
            *[
                F.when(~F.col(c).cast("long" if c == "size" else "string").eqNullSafe(
                    F.col("f_" + c).cast("long" if c == "size" else "string")
                ), F.lit(c))
                for c in COMPARED_COLUMNS
            ]
        )
    )
    return joined.select("path", "id", diffs.alias("mismatched")).where(F.size("mismatched") > 0)


def label_conflicts(catalog: DataFrame) -> DataFrame:
    rel = strip_base(F.col("path"))
    return (
        catalog.where(rel.isNotNull())
        .select("id", "path", "malicious_type", malicious_label(rel).alias("path_label"))
        .where(F.col("malicious_type") != F.col("path_label"))
    )


def catalog_class_summary(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("malicious_type", "architecture").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.col("size").cast("long")).alias("total_size"),
        F.sum(F.col("number_of_imports").cast("long")).alias("total_imports"),
        F.sum(F.col("number_of_exports").cast("long")).alias("total_exports"),
        (F.sum(F.col("size").cast("long")) / F.count(F.lit(1))).cast("double").alias("mean_size"),
    )


def fetch_backlog(task_urls: DataFrame, catalog: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Task urls neither catalogued nor ever attempted.

    The attempted URLs are made distinct first: that grouping is combined
    map-side, so a URL retried very often reaches the anti-join as one row
    instead of filling one join task with its attempts.
    """
    no_catalog = task_urls.join(catalog.select(F.col("path").alias("url")), "url", "left_anti")
    attempted = fetch_log.select("url").distinct()
    return no_catalog.join(attempted, "url", "left_anti").select(
        "url", "tasks", "first_queued_at"
    )


def unsafe_task_urls(tasks: DataFrame) -> DataFrame:
    paths = tasks.select("path").where(is_valid_path(F.col("path"))).distinct()
    return paths.select("path", unsafe_reason(F.col("path")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def daily_queue_volume(tasks: DataFrame) -> DataFrame:
    """Per UTC day: lines, null paths, distinct paths and the top path's lines."""
    with_day = tasks.select(utc_day(F.col("queued_at")).alias("day"), "path")
    per_path = with_day.where(F.col("path").isNotNull()).groupBy("day", "path").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = per_path.groupBy("day").agg(
        F.count(F.lit(1)).alias("urls"), F.max("n").alias("top_path_lines")
    )
    totals = with_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("path").isNull()).alias("null_paths"),
    )
    return totals.join(top, "day", "left").select(
        "day",
        "lines",
        "null_paths",
        F.coalesce("urls", F.lit(0)).cast("long").alias("urls"),
        F.coalesce("top_path_lines", F.lit(0)).cast("long").alias("top_path_lines"),
    )


def approx_distinct_per_day(tasks: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct non-null paths per UTC day (HyperLogLog++)."""
    return (
        tasks.where(F.col("path").isNotNull())
        .groupBy(utc_day(F.col("queued_at")).alias("day"))
        .agg(F.approx_count_distinct("path", rsd).alias("approx_urls"))
    )


def outcome_status_counts(outcomes: DataFrame) -> DataFrame:
    """outcomes carry one row per distinct path with its task count."""
    return outcomes.groupBy("status").agg(
        F.count(F.lit(1)).alias("paths"), F.sum("tasks").cast("long").alias("tasks")
    )


def fetch_error_breakdown(fetch_log: DataFrame) -> DataFrame:
    failed = fetch_log.where(~F.coalesce(F.col("http_status") == 200, F.lit(False)))
    return failed.groupBy("http_status", "error").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("url").alias("urls"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )


def _top_k(counts: DataFrame, key: str, count_col: str, k: int) -> DataFrame:
    """First k rows by count descending, then key ascending, ranked 1..k.

    ``orderBy().limit()`` plans as a take-ordered: each partition keeps its own
    k best rows and only those reach the final merge.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(count_col).desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def hot_task_paths(tasks: DataFrame, k: int = 10) -> DataFrame:
    counts = tasks.where(F.col("path").isNotNull()).groupBy("path").agg(
        F.count(F.lit(1)).alias("tasks")
    )
    return _top_k(counts, "path", "tasks", k).select("rank", "path", "tasks")


def fetch_retry_hotspots(fetch_log: DataFrame, k: int = 10) -> DataFrame:
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    counts = fetch_log.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~ok).alias("failures"),
        F.max(ok).alias("succeeded"),
    )
    return _top_k(counts, "url", "attempts", k).select("rank", "url", "attempts", "failures", "succeeded")


def identical_content_urls(fetch_log: DataFrame) -> DataFrame:
    """Groups of urls whose latest successful bodies are byte-identical.

    Bodies are reduced to (SHA-256, length) next to the scan; only those keys
    are joined and grouped.
    """
    digests = fetch_log.where((F.col("http_status") == 200) & (F.octet_length("content") > 0)).select(
        "fetch_id", F.sha2(F.col("content"), 256).alias("digest"), F.octet_length("content").cast("long").alias("n_bytes")
    )
    latest = latest_attempts(fetch_log).where(F.col("http_status") == 200).select("url", "fetch_id")
    return (
        latest.join(digests, "fetch_id")
        .groupBy("digest", "n_bytes")
        .agg(F.min("url").alias("first_url"), F.count(F.lit(1)).alias("n_urls"))
        .where(F.col("n_urls") >= 2)
        .select("first_url", "n_urls", "n_bytes")
    )


def machine_code_mix(fetch_log: DataFrame) -> DataFrame:
    latest = latest_attempts(fetch_log).where(F.col("http_status") == 200).select("url", "fetch_id")
    facts = body_facts(fetch_log).where(F.col("valid"))
    return (
        latest.join(facts, "fetch_id")
        .groupBy("machine")
        .agg(
            F.count_distinct("url").alias("urls"),
            F.count_if(F.col("size_of_image") > MAX_SIGNED_INT32).alias("overflow"),
        )
        .select(
            "machine",
            F.col("machine").isin(MACHINE_I386, MACHINE_AMD64).alias("in_scope"),
            "urls",
            "overflow",
        )
    )


def queue_lateness(tasks: DataFrame) -> DataFrame:
    """Task files that reached the queue more than a day after their name's time.

    The time in the name is read as UTC; names that do not match the pattern
    give no row.
    """
    stamp = F.regexp_extract(
        F.col("queue_file"), r"^path_list_(\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2})_[A-Za-z0-9]{5}\.csv$", 1
    )
    per_file = tasks.groupBy("queue_file").agg(
        F.min("queued_at").alias("first_queued"), F.count(F.lit(1)).alias("lines")
    )
    named = F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyy-MM-dd-HH-mm-ssX"))
    lag_micros = F.unix_micros("first_queued") - F.unix_micros("named_at")
    return (
        per_file.withColumn("named_at", F.when(stamp != "", named))
        .where(F.col("named_at").isNotNull())
        .where(lag_micros > MICROS_PER_DAY)
        .withColumn("lag_seconds", F.floor(lag_micros / 1_000_000).cast("long"))
        .select("queue_file", "named_at", "first_queued", "lag_seconds", "lines")
    )


def approx_size_quantiles(catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    return (
        catalog.where(F.col("architecture").isNotNull())
        .groupBy("malicious_type", "architecture")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.percentile_approx("size", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "malicious_type",
            "architecture",
            "files",
            F.col("q")[0].cast("int").alias("p50_size"),
            F.col("q")[1].cast("int").alias("p90_size"),
        )
    )


def sample_per_class(catalog: DataFrame, k: int = 100, seed: int = 7) -> DataFrame:
    """min(k, class size) rows per label, uniformly without replacement, repeatable by seed.

    Every row gets a seeded hash of its id, uniform on [0, 1); per label the k
    smallest win. To keep a large class out of a single sort, rows are first
    cut at a threshold that keeps about 3k + 64 rows per label (the exact
    class counts set it), and only the survivors are ranked. If a label keeps
    fewer than k rows, the threshold is raised and the cut repeated.
    """
    u = (F.xxhash64(F.col("id"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63)))
    keyed = catalog.select("id", "path", "malicious_type", u.alias("__u"))
    sizes = {r[0]: r[1] for r in catalog.groupBy("malicious_type").count().collect()}
    factor = 3.0
    while True:
        cut = F.lit(1.0)
        for label, n in sizes.items():
            t = min(1.0, (factor * k + 64) / max(n, 1))
            cut = F.when(F.col("malicious_type").eqNullSafe(F.lit(label)), F.lit(t)).otherwise(cut)
        survivors = keyed.where(F.col("__u") < cut)
        kept = {r[0]: r[1] for r in survivors.groupBy("malicious_type").count().collect()}
        if all(kept.get(label, 0) >= min(k, n) for label, n in sizes.items()):
            break
        factor *= 4
    w = Window.partitionBy("malicious_type").orderBy("__u", "id")
    return survivors.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k).select(
        "id", "path", "malicious_type"
    )


def metadata_from_log(fetch_log: DataFrame) -> DataFrame:
    from ..operators.downloads import latest_with_facts

    return metadata_records(latest_with_facts(fetch_log))


def stale_catalog_rows(catalog: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Catalog rows whose URL's latest download attempt did not return 200.

    Columns: id, path, http_status, error, fetched_at. Such files may have
    been removed from the source; the catalog keeps them (it is insert-only).
    """
    latest = latest_attempts(fetch_log).where(~F.coalesce(F.col("http_status") == 200, F.lit(False)))
    return catalog.select("id", "path").join(
        latest.select(F.col("url").alias("path"), "http_status", "error", "fetched_at"), "path"
    ).select("id", "path", "http_status", "error", "fetched_at")


def _latest_values(fetch_log: DataFrame, kind: str, read: Callable[[bytes | None], object]) -> DataFrame:
    """What `read` makes of each URL's latest body: url, malicious_type, value (of type `kind`).

    URLs whose latest attempt failed, or gives no value, are left out. Bodies are read next to the scan, so
    only values move.
    """
    kind = DataType.fromDDL(kind)
    keys = ("url", "fetched_at", "fetch_id", "rel_path")
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    values = with_body_value(fetch_log.where(ok).select(*keys, "content"), "value", kind, read)
    failed = fetch_log.where(~ok).select(*keys, F.lit(None).cast(kind).alias("value"))
    latest = F.max_by(F.struct("rel_path", "value"), F.struct("fetched_at", "fetch_id")).alias("l")
    return (
        values.unionByName(failed)
        .groupBy("url")
        .agg(latest)
        .where(F.col("l.value").isNotNull())
        .select("url", malicious_label(F.col("l.rel_path")).alias("malicious_type"), "l.value")
    )


def _per_label() -> tuple:
    malicious = F.col("malicious_type") == "malicious"
    return F.count_if(~malicious).alias("clean"), F.count_if(malicious).alias("malicious")


def imported_dll_labels(fetch_log: DataFrame) -> DataFrame:
    """Per imported DLL, how many clean and malicious files use it: dll, clean, malicious.

    Counts each URL whose latest attempt returned a valid image, of any machine.
    """
    files = _latest_values(fetch_log, "array<string>", imported_dlls)
    return files.select("malicious_type", F.explode("value").alias("dll")).groupBy("dll").agg(*_per_label())


def import_families(fetch_log: DataFrame) -> DataFrame:
    """Files that import exactly the same functions in the same order: import_hash, clean, malicious, first_url.

    Clean-labelled files in a family of malicious ones are worth a review. Files without imported
    functions belong to no family.
    """
    files = _latest_values(fetch_log, "string", import_hash)
    return files.groupBy(F.col("value").alias("import_hash")).agg(*_per_label(), F.min("url").alias("first_url"))


def section_entropy(fetch_log: DataFrame) -> DataFrame:
    """How random the bytes of each section of every image are, as packed or encrypted code is.

    Columns: url, section, executable, n_bytes, entropy (0 to 8 bits), malicious_type.
    """
    files = _latest_values(fetch_log, SECTIONS, section_entropies)
    return files.select("url", "malicious_type", F.inline("value")).select(
        "url", "section", "executable", "n_bytes", "entropy", "malicious_type"
    )
