"""Every job that has reference SQL returns exactly the rows DuckDB computes."""

import pytest
from compare import as_multiset, duckdb_rows, spark_rows

from exeledger.plans import jobs
from exeledger.plans.reference_sql import REFERENCE_SQL

TABLES = ("index_pages", "manifests", "path_requests", "task_queue", "fetch_log", "files_metadata")

JOBS = {
    "label_conflicts": jobs.label_conflicts,
    "distinct_paths": jobs.distinct_paths,
    "known_paths": jobs.known_paths,
    "new_paths": jobs.new_paths,
    "fetch_backlog": jobs.fetch_backlog,
    "unsafe_task_urls": jobs.unsafe_task_urls,
    "daily_queue_volume": jobs.daily_queue_volume,
    "retry_after_failure": jobs.retry_after_failure,
    "catalog_class_summary": jobs.catalog_class_summary,
    "fetch_error_breakdown": jobs.fetch_error_breakdown,
    "hot_task_paths": jobs.hot_task_paths,
    "fetch_retry_hotspots": jobs.fetch_retry_hotspots,
    "download_filter": jobs.download_filter,
    "identical_content_urls": jobs.identical_content_urls,
    "class_quota": jobs.class_quota,
    "request_validity_audit": jobs.request_validity_audit,
    "manifest_filter": jobs.manifest_filter,
    "manifest_count": jobs.manifest_count,
    "queue_manifest_tasks": jobs.queue_manifest_tasks,
    "manifest_duplicate_uploads": jobs.manifest_duplicate_uploads,
    "queue_lateness": jobs.queue_lateness,
    "file_type": jobs.file_type_check,
    "malicious_label": jobs.malicious_label_of_paths,
    "catalog_create": jobs.catalog_create,
    "manifest_catalog_coverage": jobs.manifest_catalog_coverage,
    "stale_catalog_rows": jobs.stale_catalog_rows,
    "task_full_urls": jobs.task_full_urls,
    "index_fetch": jobs.index_fetch,
    "manifest_scan": jobs.manifest_scan,
    "download_wait": jobs.download_wait,
}


def test_every_statement_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = as_multiset(spark_rows(JOBS[name](spark, data_dir)))
    want = as_multiset(duckdb_rows(REFERENCE_SQL[name], data_dir, TABLES))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
