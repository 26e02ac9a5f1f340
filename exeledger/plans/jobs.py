"""Batch jobs over the workload's tables.

Every job takes a session and the folder holding the input tables, and returns
a DataFrame without collecting it. Jobs read only the columns they use and
compose the operators of :mod:`exeledger.operators`, so Catalyst sees one plan
per job and prunes, pushes down and co-partitions across operator boundaries.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import file_type, is_valid_path, malicious_label, type_allowed
from ..operators import catalog as cat
from ..operators import dispatch, downloads, ingest, listing, manifests, queue_waits
from ..operators.fetch import fetch_contents
from ..operators.pe import architecture, inspect_pe
from ..schemas import MACHINE_AMD64, MACHINE_I386
from ..session import scratch_path
from ..sources.tables import read_table
from . import reports

# Parameters of the fixed-size jobs.
FIRST_FILES_N = 100
TAKE_N = 25
TAKE_CURSOR = 10
TOP_K = 10
SAMPLE_PER_CLASS = 100


def _t(spark: SparkSession, data_dir: str, name: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, name, *cols)


# --- downloads and PE facts --------------------------------------------------


def pe_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    bodies = downloads.successful_bodies(_t(spark, data_dir, "fetch_log", "fetch_id", "http_status", "content"))
    return inspect_pe(bodies).select(
        "fetch_id", "valid", "machine", "size_of_image",
        F.col("n_imports"), F.col("n_exports"),
    )


def _valid_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _t(spark, data_dir, "fetch_log", "fetch_id", "http_status", "content")
    return downloads.body_facts(log).where(F.col("valid"))


def parse_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return downloads.parse_failures(_t(spark, data_dir, "fetch_log", "fetch_id", "url", "http_status", "content"))


def architecture_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _valid_facts(spark, data_dir)
        .where(F.col("machine").isin(MACHINE_I386, MACHINE_AMD64))
        .select("fetch_id", "machine", architecture(F.col("machine")).alias("architecture"))
    )


def image_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    fits = F.col("size_of_image") <= cat.MAX_SIGNED_INT32
    return (
        _valid_facts(spark, data_dir)
        .where(F.col("machine").isin(MACHINE_I386, MACHINE_AMD64))
        .select(
            "fetch_id",
            "size_of_image",
            fits.alias("fits"),
            F.when(fits, F.col("size_of_image").cast("int")).alias("size"),
        )
    )


def import_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_facts(spark, data_dir).select("fetch_id", F.col("n_imports").alias("number_of_imports"))


def export_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid_facts(spark, data_dir).select("fetch_id", F.col("n_exports").alias("number_of_exports"))


def image_architecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog architecture of every valid image: fetch_id, machine, architecture (null if neither)."""
    return _valid_facts(spark, data_dir).select(
        "fetch_id", "machine", architecture(F.col("machine")).alias("architecture")
    )


def image_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded image size of every valid image: fetch_id, size_of_image, n_bytes (body length)."""
    return _valid_facts(spark, data_dir).select("fetch_id", "size_of_image", "n_bytes")


def download_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return downloads.download_filter(
        _t(spark, data_dir, "fetch_log", "fetch_id", "url", "fetched_at", "http_status", "error", "rel_path", "content")
    )


def metadata_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.metadata_from_log(_t(spark, data_dir, "fetch_log"))


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    meta = metadata_project(spark, data_dir)
    return meta.select(
        "path",
        cat.constraint_reason(F.col("size"), F.col("architecture"), F.col("type")).alias("reason"),
    )


def retry_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    return downloads.retry_after_failure(_t(spark, data_dir, "fetch_log", "fetch_id", "url", "fetched_at", "http_status"))


def fetch_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fetch_error_breakdown(_t(spark, data_dir, "fetch_log", "url", "fetched_at", "http_status", "error"))


def fetch_retry_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fetch_retry_hotspots(_t(spark, data_dir, "fetch_log", "url", "http_status"), TOP_K)


def identical_content_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.identical_content_urls(_t(spark, data_dir, "fetch_log"))


def _downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "fetch_log", "url", "fetched_at", "fetch_id", "rel_path", "http_status", "content")


def imported_dll_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clean and malicious files use each imported DLL."""
    return reports.imported_dll_labels(_downloads(spark, data_dir))


def import_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of files that import exactly the same functions, with how many are clean and malicious."""
    return reports.import_families(_downloads(spark, data_dir))


def section_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How random the bytes of each section of every downloaded image are."""
    return reports.section_entropy(_downloads(spark, data_dir))


def machine_code_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.machine_code_mix(_t(spark, data_dir, "fetch_log"))


# --- task paths and the catalog ------------------------------------------------


def _tasks(spark, data_dir, *cols):
    return _t(spark, data_dir, "task_queue", *(cols or ("path",)))


def _catalog(spark, data_dir, *cols):
    return _t(spark, data_dir, "files_metadata", *cols)


def distinct_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.distinct_task_urls(_tasks(spark, data_dir, "path", "queued_at")).select("url", "tasks")


def task_full_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null task path with the URL its download would use."""
    from ..functions.paths import full_url

    paths = _tasks(spark, data_dir).where(F.col("path").isNotNull()).distinct()
    return paths.select("path", full_url(F.col("path")).alias("url"))


def known_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    urls = distinct_paths(spark, data_dir).select("url")
    return cat.known_urls(urls, _catalog(spark, data_dir, "path", "id")).select("url", "id")


def new_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.new_urls(distinct_paths(spark, data_dir), _catalog(spark, data_dir, "path"))


def fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    urls = ingest.distinct_task_urls(_tasks(spark, data_dir, "path", "queued_at"))
    return reports.fetch_backlog(urls, _catalog(spark, data_dir, "path"), _t(spark, data_dir, "fetch_log", "url"))


def file_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _tasks(spark, data_dir).where(F.col("path").isNotNull()).distinct()
    t = file_type(F.col("path"))
    return paths.select("path", t.alias("type"), type_allowed(t).alias("allowed"))


def malicious_label_of_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = _tasks(spark, data_dir).where(is_valid_path(F.col("path"))).distinct()
    return paths.select("path", malicious_label(F.col("path")).alias("malicious_type"))


def unsafe_task_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unsafe_task_urls(_tasks(spark, data_dir))


def daily_queue_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_queue_volume(_tasks(spark, data_dir, "path", "queued_at"))


def approx_distinct_task_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_per_day(_tasks(spark, data_dir, "path", "queued_at"))


def hot_task_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hot_task_paths(_tasks(spark, data_dir), TOP_K)


def queue_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.queue_lateness(_tasks(spark, data_dir, "queue_file", "queued_at"))


def download_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how long queued files waited for their next download attempt."""
    return queue_waits.daily_waits(_tasks(spark, data_dir, "path", "queued_at"), _t(spark, data_dir, "fetch_log", "url", "fetched_at"))


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_outcomes(
        _tasks(spark, data_dir),
        _catalog(spark, data_dir, "path"),
        _t(spark, data_dir, "fetch_log"),
    )


def ingest_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _outcomes(spark, data_dir).select("path", "url", "status")


def outcome_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return _outcomes(spark, data_dir).select("path", "status", "http_status", "error")


def outcome_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.outcome_status_counts(_outcomes(spark, data_dir))


def catalog_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.stored_rows(_outcomes(spark, data_dir))


def surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = _catalog(spark, data_dir, "id")
    return cat.assign_ids(catalog_after_ingest(spark, data_dir).select("path"), cat.max_id(catalog)).select("path", "id")


def catalog_merge_new(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.merge_new(_catalog(spark, data_dir), catalog_after_ingest(spark, data_dir))


def catalog_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog as it stands: the existing table, or an empty typed one."""
    from ..sources.tables import table_path

    path = table_path(data_dir, "files_metadata")
    try:
        existing = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return cat.empty_catalog(spark)
    return existing.select(*[F.col(f.name).cast(f.dataType) for f in cat.CATALOG_SCHEMA.fields])


def catalog_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.catalog_class_summary(_catalog(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_conflicts(_catalog(spark, data_dir, "id", "path", "malicious_type"))


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.catalog_drift(_catalog(spark, data_dir), metadata_project(spark, data_dir))


def stale_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stale_catalog_rows(
        _catalog(spark, data_dir, "id", "path"),
        _t(spark, data_dir, "fetch_log", "fetch_id", "url", "fetched_at", "http_status", "error", "rel_path"),
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_size_quantiles(_catalog(spark, data_dir, "malicious_type", "architecture", "size"))


def catalog_sample_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sample_per_class(_catalog(spark, data_dir, "id", "path", "malicious_type"), SAMPLE_PER_CLASS)


def content_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download every task URL that the catalog lacks, with the log of downloads in place of the site."""
    urls = new_paths(spark, data_dir).select("url")
    return fetch_contents(urls, recorded=_t(spark, data_dir, "fetch_log"))


# --- index pages and pools ----------------------------------------------------


def _pages(spark, data_dir):
    return _t(spark, data_dir, "index_pages")


def link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.link_extract(_pages(spark, data_dir))


def href_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.href_filter(_pages(spark, data_dir))


def skip_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.skip_navigation(_pages(spark, data_dir))


def index_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.latest_index_fetches(_pages(spark, data_dir))


def index_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.index_fetch_status(_pages(spark, data_dir))


def build_path_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.build_path_pool(_pages(spark, data_dir))


def balanced_take(spark: SparkSession, data_dir: str) -> DataFrame:
    quota = (TAKE_N + 1) // 2
    return listing.take_slice(build_path_pool(spark, data_dir), TAKE_CURSOR, quota)


def pool_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    quota = (TAKE_N + 1) // 2
    return listing.remainder(build_path_pool(spark, data_dir), TAKE_CURSOR, quota)


def pool_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.pool_refresh_diff(_pages(spark, data_dir))


def pool_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.pool_label_mismatch(build_path_pool(spark, data_dir))


def process_first_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue n = 100 files (50 per class from the pools), ingest them, return new rows."""
    quota = (FIRST_FILES_N + 1) // 2
    taken = listing.take_slice(build_path_pool(spark, data_dir), 0, quota).select("path")
    # Only the attempts for these files are worth inspecting.
    log = ingest.attempts_for(taken, _t(spark, data_dir, "fetch_log"))
    outcomes = ingest.route_outcomes(ingest.task_path_counts(taken), _catalog(spark, data_dir, "path"), log)
    return ingest.stored_rows(outcomes)


# --- requests and task queueing -------------------------------------------------


def _requests(spark, data_dir):
    return _t(spark, data_dir, "path_requests", "request_id", "body")


def class_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispatch.request_quotas(_requests(spark, data_dir))


def request_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispatch.request_reasons(_requests(spark, data_dir)).groupBy("reason").agg(
        F.count(F.lit(1)).alias("requests")
    )


def queue_balanced_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispatch.serve_requests(_requests(spark, data_dir), build_path_pool(spark, data_dir))


def pool_cursor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cursor of both class pools before and after every valid request."""
    quotas = class_quota(spark, data_dir).where(F.col("valid"))
    return dispatch.cursor_audit(quotas, dispatch.pool_sizes(build_path_pool(spark, data_dir)))


def task_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many paths each valid request really queues."""
    served = pool_cursor_audit(spark, data_dir).groupBy("request_id").agg(F.sum("taken").alias("queued"))
    valid = class_quota(spark, data_dir).where(F.col("valid")).select("request_id", "n")
    return valid.join(served, "request_id").select("request_id", "n", "queued")


def batch_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispatch.batch_names(class_quota(spark, data_dir).where(F.col("valid")))


def _manifests(spark, data_dir, *cols):
    return _t(spark, data_dir, "manifests", *cols)


def manifest_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.manifest_filter(_manifests(spark, data_dir, "manifest_id", "file_name"))


def manifest_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.manifest_count(_manifests(spark, data_dir, "manifest_id", "file_name", "body"))


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.manifest_lines(_manifests(spark, data_dir, "manifest_id", "file_name", "body"))


def queue_manifest_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.queued_lines(_manifests(spark, data_dir, "manifest_id", "file_name", "body"))


def manifest_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.catalog_coverage(
        _manifests(spark, data_dir, "manifest_id", "file_name", "body"), _catalog(spark, data_dir, "path")
    )


def manifest_duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.duplicate_uploads(_manifests(spark, data_dir))


def task_union(spark: SparkSession, data_dir: str) -> DataFrame:
    batches = queue_balanced_batches(spark, data_dir).select(
        F.when(F.col("listing") == "0", "clean").otherwise("malicious").alias("batch"),
        F.col("request_id").alias("source_id"),
        F.col("pos").alias("seq"),
        "path",
    )
    lines = queue_manifest_tasks(spark, data_dir).select(
        F.lit("manifest").alias("batch"),
        F.col("manifest_id").alias("source_id"),
        F.col("line_no").alias("seq"),
        "path",
    )
    return batches.unionByName(lines)


def task_write_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each manifest's lines as a task file, then read the files back."""
    from ..session import scratch_path
    from ..sources.tasks import read_task_files, write_task_files

    lines = queue_manifest_tasks(spark, data_dir)
    queue = scratch_path(spark, "task-roundtrip")
    write_task_files(lines, queue, "manifest_id", "line_no")
    return roundtrip_lines(spark, queue, lines)


def roundtrip_lines(spark: SparkSession, queue: str, lines: DataFrame) -> DataFrame:
    """Records read back from `queue`, numbered by their place in their file.

    A task file holds paths only, so the k-th record of a manifest's file is
    matched to that manifest's k-th queued line to recover its line number.
    """
    from pyspark.sql import Window

    from ..sources.tasks import read_task_files

    back = read_task_files(spark, queue).withColumn(
        "manifest_id", F.regexp_extract("task_file", r"manifest_id=(-?\d+)", 1).cast("long")
    ).withColumn("__order", F.monotonically_increasing_id())
    w_back = Window.partitionBy("manifest_id").orderBy("__order")
    w_lines = Window.partitionBy("manifest_id").orderBy("line_no")
    back = back.withColumn("k", F.row_number().over(w_back))
    numbered = lines.select("manifest_id", "line_no").withColumn("k", F.row_number().over(w_lines))
    return back.join(numbered, ["manifest_id", "k"], "left").select("manifest_id", "line_no", "path")


def malicious_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    from .classifier import train_and_score

    model_dir = scratch_path(spark, "malicious-classifier")
    return train_and_score(_catalog(spark, data_dir), catalog_after_ingest(spark, data_dir), model_dir)
