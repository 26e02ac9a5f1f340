"""Ingest: from queued task paths to one outcome per path and new catalog rows.

Every distinct task path gets exactly one status, the first that applies:

1. ``invalid_path``: null, or under two characters.
2. ``duplicate``: its URL is already in the catalog; nothing is downloaded.
3. ``download_error``: no attempt, or the latest attempt is not status 200.
4. ``parse_error``: the body is not a PE image, or ends before its SizeOfImage.
5. ``unsupported_architecture``: machine is neither x86 nor x64.
6. ``size_overflow``: SizeOfImage does not fit the signed 32-bit column.
7. ``invalid_type``: the last three characters are neither DLL nor EXE.
8. ``stored``: the path becomes a catalog row.

Task paths are first collapsed to one row per path with a count, using a
map-side combined aggregate, so a path queued millions of times costs one row
per input partition. The catalog and download joins are all keyed by URL and
share one hash partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import file_type, full_url, is_valid_path, malicious_label, strip_base
from ..schemas import (
    DEFAULT_BASE_URL,
    MACHINE_AMD64,
    MACHINE_I386,
    STATUS_DOWNLOAD_ERROR,
    STATUS_DUPLICATE,
    STATUS_INVALID_PATH,
    STATUS_INVALID_TYPE,
    STATUS_PARSE_ERROR,
    STATUS_SIZE_OVERFLOW,
    STATUS_STORED,
    STATUS_UNSUPPORTED_ARCH,
)
from ..session import is_complete, saved, write_once
from .catalog import MAX_SIGNED_INT32, append_new, create_catalog
from .downloads import latest_with_facts
from .fetch import fetch_facts
from .membership import possibly_in
from .pe import architecture

#: What is kept of an outcome; requests only where files were downloaded.
OUTCOME_COLUMNS = (
    "path", "url", "status", "http_status", "error", "tasks",
    "size_of_image", "machine", "n_imports", "n_exports", "requests",
)


def task_path_counts(tasks: DataFrame) -> DataFrame:
    """One row per distinct task path (null is one value): path, tasks."""
    return tasks.groupBy("path").agg(F.count(F.lit(1)).alias("tasks"))


def distinct_task_urls(tasks: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One row per distinct URL of a valid task path: url, tasks, first_queued_at."""
    valid = tasks.where(is_valid_path(F.col("path")))
    return (
        valid.groupBy("path")
        .agg(F.count(F.lit(1)).alias("tasks"), F.min("queued_at").alias("first_queued_at"))
        .select(full_url(F.col("path"), base_url).alias("url"), "tasks", "first_queued_at")
    )


def attempts_for(paths: DataFrame, fetch_log: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The download attempts of the URLs of `paths`, and few others.

    A micro-batch names few URLs compared with the whole log, so the log is
    cut to about those URLs before any body is inspected. Bodies are not
    shuffled for it; a join by URL or path has to follow.
    """
    return possibly_in(fetch_log.withColumn("__url", F.xxhash64("url")), "__url", _url_hashes(paths, base_url)).drop("__url")


def _url_hashes(paths: DataFrame, base_url: str) -> DataFrame:
    """The hashed URL of each valid path; Spark sends the same ones to the log and to the catalog."""
    return paths.where(is_valid_path(F.col("path"))).select(F.xxhash64(full_url(F.col("path"), base_url)).alias("__url"))


def metadata_records(downloads: DataFrame) -> DataFrame:
    """Seven-column metadata of each url whose latest attempt is a valid PE body.

    `downloads` is :func:`latest_with_facts` output. size stays a bigint here:
    constraints are applied later.
    """
    rel = F.col("rel_path")
    return downloads.where((F.col("http_status") == 200) & F.col("valid")).select(
        F.col("url").alias("path"),
        F.col("size_of_image").alias("size"),
        file_type(rel).alias("type"),
        architecture(F.col("machine")).alias("architecture"),
        F.col("n_imports").alias("number_of_imports"),
        F.col("n_exports").alias("number_of_exports"),
        malicious_label(rel).alias("malicious_type"),
    )


def route_outcomes(
    paths: DataFrame,
    catalog: DataFrame,
    fetch_log: DataFrame,
    base_url: str = DEFAULT_BASE_URL,
    saved_paths: bool = False,
) -> DataFrame:
    """Give each row of `paths` (column ``path``, any extra columns kept) a status.

    Adds url, status, http_status, error and the fields needed to build its
    catalog row: size_of_image, machine, n_imports, n_exports.

    A task URL is the base followed by the path, so matching URLs equals
    matching relative paths once the base is stripped from catalog and log
    URLs (URLs outside the base can match no task). All three inputs are
    therefore keyed by the relative path, and when `paths` is already
    partitioned by path (as after :func:`task_path_counts`) the joins add no
    shuffle on that side.

    With `saved_paths`, `paths` is cheap to read again, and its hashes tell which rows of the
    catalog to shuffle.
    """
    downloads = latest_with_facts(
        fetch_log.select("url", "fetch_id", "fetched_at", "http_status", "error", "rel_path", "content"),
        key=strip_base(F.col("url"), base_url),
        key_name="path",
    )
    return _routed(paths, _known_paths(paths, catalog, base_url, saved_paths), downloads, base_url)


def download_outcomes(
    paths: DataFrame, catalog: DataFrame, base_url: str = DEFAULT_BASE_URL, **download
) -> DataFrame:
    """Like :func:`route_outcomes`, but download the files now instead of reading a log.

    Only valid paths that the catalog lacks are requested, each once; `paths` must be
    distinct. `download` holds options of :func:`exeledger.operators.fetch.fetch_facts`. Adds
    requests, how often the site was asked for the file. Save the result: every action on it
    downloads again.
    """
    if download.get("recorded") is not None:
        download["recorded"] = attempts_for(paths, download["recorded"], base_url)
    known = _known_paths(paths, catalog, base_url, saved_paths=True)
    wanted = paths.where(is_valid_path(F.col("path"))).join(known, "path", "left_anti")
    urls = wanted.select(full_url(F.col("path"), base_url).alias("url"))
    facts = fetch_facts(urls, base_url=base_url, **download)
    return _routed(paths, None, facts.withColumn("path", strip_base(F.col("url"), base_url)), base_url)


def _known_paths(paths: DataFrame, catalog: DataFrame, base_url: str, saved_paths: bool = False) -> DataFrame:
    """Those of `paths` that the catalog holds.

    Spark sends a small table of paths to the catalog's files, so a micro-batch doesn't shuffle the catalog.
    With `saved_paths`, hashes are sent instead, for any number of paths. Few other paths of the catalog
    pass then, so a join by path has to follow.
    """
    stored = catalog.select(F.xxhash64("path").alias("__url"), strip_base(F.col("path"), base_url).alias("path"))
    if saved_paths:
        known = possibly_in(stored, "__url", _url_hashes(paths, base_url))
    else:
        known = stored.join(paths.select("path"), "path", "left_semi")
    return known.select("path").dropDuplicates().withColumn("__known", F.lit(True))


def _routed(paths: DataFrame, known: DataFrame | None, downloads: DataFrame, base_url: str) -> DataFrame:
    """`paths` with their status, given the catalog's paths and the facts of each path's download.

    Without `known`, `downloads` has all valid paths that the catalog lacks, and the others are known.
    """
    path = F.col("path")
    requests = [F.col("requests")] if "requests" in downloads.columns else []
    facts = downloads.select(
        "path", "http_status", "error", "valid", "machine", "size_of_image", "n_imports", "n_exports", *requests
    )
    if known is None:
        joined = paths.join(facts, "path", "left").withColumn("__known", F.when(F.col("requests").isNull(), F.lit(True)))
    else:
        joined = paths.join(known, "path", "left").join(facts, "path", "left")
    status = (
        F.when(~is_valid_path(path), F.lit(STATUS_INVALID_PATH))
        .when(F.col("__known").isNotNull(), F.lit(STATUS_DUPLICATE))
        .when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit(STATUS_DOWNLOAD_ERROR))
        .when(~F.coalesce(F.col("valid"), F.lit(False)) | F.col("size_of_image").isNull(), F.lit(STATUS_PARSE_ERROR))
        .when(~F.col("machine").isin(MACHINE_I386, MACHINE_AMD64), F.lit(STATUS_UNSUPPORTED_ARCH))
        .when(F.col("size_of_image") > MAX_SIGNED_INT32, F.lit(STATUS_SIZE_OVERFLOW))
        .when(~file_type(path).isin("DLL", "EXE"), F.lit(STATUS_INVALID_TYPE))
        .otherwise(F.lit(STATUS_STORED))
    )
    looked = ~F.col("status").isin(STATUS_INVALID_PATH, STATUS_DUPLICATE)
    if requests:
        joined = joined.withColumn("requests", F.coalesce("requests", F.lit(0)))
    return (
        joined.withColumn("url", full_url(path, base_url))
        .withColumn("status", status)
        .withColumn("http_status", F.when(looked, F.col("http_status")))
        .withColumn("error", F.when(looked, F.col("error")))
        .drop("__known")
    )


def catalog_values() -> dict[str, Column]:
    """What the catalog stores of an outcome's file, besides its URL."""
    path = F.col("path")
    return {
        "size": F.col("size_of_image").cast("int"),
        "type": file_type(path),
        "architecture": architecture(F.col("machine")),
        "number_of_imports": F.col("n_imports").cast("int"),
        "number_of_exports": F.col("n_exports").cast("int"),
        "malicious_type": malicious_label(path),
    }


def stored_rows(outcomes: DataFrame) -> DataFrame:
    """Catalog rows (metadata columns, catalog types) of outcomes with status stored."""
    values = [value.alias(name) for name, value in catalog_values().items()]
    return outcomes.where(F.col("status") == STATUS_STORED).select(F.col("url").alias("path"), *values)


def credited(takes: DataFrame, outcomes: DataFrame, *order: str) -> DataFrame:
    """Give each of several takers of the same paths its own status, as if they were ingested in order.

    `takes` holds each taker's distinct paths, with the columns of `order` that say who comes first;
    `outcomes` holds each path's status when all were ingested together. The first taker of a stored
    path stored it, and for the others it is a duplicate. A file that failed fails for all.
    """
    first = takes.groupBy("path").agg(F.min(F.struct(*order)).alias("__first"))
    statuses = first.join(outcomes.select("path", "status"), "path")
    later = (F.col("status") == STATUS_STORED) & (F.struct(*order) > F.col("__first"))
    status = F.when(later, STATUS_DUPLICATE).otherwise(F.col("status"))
    return takes.join(statuses, "path").withColumn("status", status).drop("__first")


def ingest_outcomes(tasks: DataFrame, catalog: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Outcome of every distinct task path: path, url, status, http_status, error, tasks."""
    return route_outcomes(task_path_counts(tasks), catalog, fetch_log)


def ingest_once(
    spark: SparkSession,
    tasks: DataFrame,
    outcomes_of: Callable[[DataFrame, DataFrame], DataFrame],
    catalog_dir: str,
    outcome_folder: str,
) -> DataFrame:
    """Save the outcome of every distinct task path, then append the stored rows to the catalog.

    `outcomes_of` takes the paths and the catalog's ``path`` column. A repeated call with the same
    `outcome_folder` reads the saved outcomes back, so it neither downloads again nor takes its own
    rows for duplicates; the append skips paths that the catalog holds. It looks them up only if the
    outcomes are from an earlier call or the catalog has changed since they were found.
    """
    catalog = create_catalog(spark, catalog_dir).select("path")
    compared = None
    if not is_complete(spark, outcome_folder):
        paths = saved(task_path_counts(tasks.select("path")), "task-paths")
        outcomes = outcomes_of(paths, catalog)
        if write_once(outcomes.select(*(c for c in OUTCOME_COLUMNS if c in outcomes.columns)), outcome_folder):
            compared = catalog
    outcomes = spark.read.parquet(outcome_folder)
    append_new(spark, stored_rows(outcomes), catalog_dir, compared)
    return outcomes
