"""Attempts dealt into parts give exact results, whatever the number of parts."""

import pytest
from pyspark.sql import functions as F
from compare import as_multiset, duckdb_rows, spark_rows

from exeledger.operators import downloads
from exeledger.plans import jobs
from exeledger.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("parts", [1, 3])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retry_after_failure_with_hot_urls(spark, data_root, monkeypatch, folder, parts):
    monkeypatch.setattr(downloads, "URL_PARTS", parts)
    data_dir = f"{data_root}/{folder}"
    got = as_multiset(spark_rows(jobs.retry_after_failure(spark, data_dir)))
    want = as_multiset(duckdb_rows(REFERENCE_SQL["retry_after_failure"], data_dir, ("fetch_log",)))
    assert got == want


def test_hot_url_ties_and_nulls(spark, monkeypatch):
    monkeypatch.setattr(downloads, "URL_PARTS", 4)
    rows = [
        # hot: five attempts, two failures (one with a null status) before the first 200
        ("h", 1, "2024-01-01 00:00:00", 500),
        ("h", 2, "2024-01-01 00:00:00", None),
        ("h", 3, "2024-01-01 00:00:01", 200),
        ("h", 4, "2024-01-01 00:00:02", 404),
        ("h", 5, "2024-01-01 00:00:03", 200),
        # cold: same fetched_at, fetch_id breaks the tie
        ("c", 7, "2024-01-02 00:00:00", 200),
        ("c", 6, "2024-01-02 00:00:00", 503),
        # never succeeds
        ("n", 8, "2024-01-03 00:00:00", 500),
        # first attempt succeeds
        ("s", 9, "2024-01-04 00:00:00", 200),
        ("s", 10, "2024-01-04 00:00:01", 500),
    ]
    df = spark.createDataFrame(rows, "url string, fetch_id long, fetched_at string, http_status int").withColumn(
        "fetched_at", F.to_timestamp("fetched_at")
    )
    got = {r["url"]: (r["failures_before"], str(r["first_attempt_at"]), str(r["first_success_at"]))
           for r in downloads.retry_after_failure(df).collect()}
    assert got == {
        "h": (2, "2024-01-01 00:00:00", "2024-01-01 00:00:01"),
        "c": (1, "2024-01-02 00:00:00", "2024-01-02 00:00:00"),
    }
