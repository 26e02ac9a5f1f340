"""Readers for the workload's input tables.

Each reader selects the columns it names, so Parquet scans read only those
columns and filters written later reach the scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "index_pages": ("page_id", "listing", "url", "http_status", "fetched_at", "html"),
    "manifests": ("manifest_id", "file_name", "uploaded_at", "body"),
    "path_requests": ("request_id", "received_at", "body"),
    "task_queue": ("queue_file", "line_no", "path", "queued_at"),
    "fetch_log": ("fetch_id", "rel_path", "url", "fetched_at", "http_status", "error", "content"),
    "files_metadata": (
        "id",
        "path",
        "size",
        "type",
        "architecture",
        "number_of_imports",
        "number_of_exports",
        "malicious_type",
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read `name` from `data_dir`, keeping `columns` (all known columns if none)."""
    cols = columns or TABLE_COLUMNS[name]
    return spark.read.parquet(table_path(data_dir, name)).select(*cols)
