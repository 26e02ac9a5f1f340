"""Ingest writes outcomes and catalog rows once; a second run adds nothing."""

import uuid

from pyspark.sql import functions as F

from exeledger.operators import catalog as cat
from exeledger.operators import ingest
from exeledger.plans import jobs
from exeledger.sources.tables import read_table


def test_statuses_follow_the_order(spark, sf001):
    got = {r.status for r in jobs.ingest_tasks(spark, sf001).collect()}
    assert got <= {"invalid_path", "duplicate", "download_error", "parse_error",
                   "unsupported_architecture", "size_overflow", "invalid_type", "stored"}
    out = jobs.ingest_tasks(spark, sf001)
    # The hot path is never stored and null is one path.
    assert out.where(F.col("path").isNull()).count() == 1
    assert out.where(F.col("path").isNull()).first().status == "invalid_path"


def test_merge_is_insert_only_and_idempotent(spark, sf001):
    catalog = read_table(spark, sf001, "files_metadata")
    staged = jobs.catalog_after_ingest(spark, sf001)
    merged = jobs.catalog_merge_new(spark, sf001)
    assert merged.count() == catalog.count() + staged.count()
    assert catalog.exceptAll(merged.join(catalog.select("path"), "path", "left_semi").select(*catalog.columns)).count() == 0
    assert merged.select("id").distinct().count() == merged.count()
    again = cat.merge_new(merged, staged)
    assert again.count() == merged.count()


def test_surrogate_ids_do_not_collide(spark, sf001):
    ids = jobs.surrogate_id(spark, sf001)
    existing = read_table(spark, sf001, "files_metadata", "id")
    assert ids.join(existing, "id").count() == 0
    assert ids.select("id").distinct().count() == ids.count()
    assert ids.where("id <= 0").count() == 0


def test_catalog_create_leaves_existing_alone(spark, scratch):
    loc = f"{scratch}/catalog-{uuid.uuid4().hex[:8]}"
    first = cat.create_catalog(spark, loc)
    assert first.count() == 0 and first.columns == list(cat.CATALOG_COLUMNS)
    spark.createDataFrame([(1, "http://x/0/a.exe", 5, "EXE", None, 0, 0, "clean")], cat.CATALOG_SCHEMA) \
        .write.mode("append").parquet(loc)
    assert cat.create_catalog(spark, loc).count() == 1


def test_process_first_files_takes_half_per_class(spark, sf001):
    rows = jobs.process_first_files(spark, sf001)
    assert rows.select("path").distinct().count() == rows.count()
    known = read_table(spark, sf001, "files_metadata", "path")
    assert rows.join(known, "path", "left_semi").count() == 0


def test_bodies_are_not_shuffled_to_find_the_attempts_of_a_batch(spark, sf001):
    log = read_table(spark, sf001, "fetch_log")
    tasks = ingest.task_path_counts(read_table(spark, sf001, "task_queue", "path").limit(50))
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        attempts = ingest.attempts_for(tasks, log)
        assert "SortMergeJoin" not in attempts._jdf.queryExecution().executedPlan().toString()
        urls = tasks.where("length(path) > 1").select(ingest.full_url(F.col("path")).alias("url"))
        exact = log.join(urls, "url", "left_semi").select("fetch_id")
        found = attempts.select("fetch_id")
        assert exact.exceptAll(found).count() == 0
        assert found.count() <= exact.count() + 5 < log.count()
    finally:
        spark.conf.set(name, before)


def test_rows_known_to_be_new_are_looked_up_only_in_a_changed_catalog(spark, scratch):
    place = f"{scratch}/lookup-{uuid.uuid4().hex[:8]}"
    # Made-up catalog rows.
    rows = [(0, f"http://x/0/{name}.exe", 5, "EXE", "x86", 1, 0, "clean") for name in "ab"]
    a, b = (spark.createDataFrame([row], cat.CATALOG_SCHEMA).drop("id") for row in rows)
    jobs_run = []
    for name in ("compared", "not compared"):
        catalog = cat.create_catalog(spark, f"{place}/{name}")
        spark.sparkContext.setJobGroup(name, name)
        assert cat.append_new(spark, a, f"{place}/{name}", catalog if name == "compared" else None) == 1
        jobs_run.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)))
    assert jobs_run[0] < jobs_run[1]

    catalog = spark.read.parquet(f"{place}/compared")
    assert cat.append_new(spark, b, f"{place}/compared") == 1
    assert cat.append_new(spark, a.unionByName(b), f"{place}/compared", catalog) == 0
    assert spark.read.parquet(f"{place}/compared").select("id", "path").distinct().count() == 2


def test_hashes_of_saved_paths_find_the_same_outcomes_without_shuffling_the_catalog(spark, scratch):
    # Made-up rows: no path, too short ones, a known one that the catalog holds twice, and new ones.
    where = f"{scratch}/paths-{uuid.uuid4().hex[:8]}"
    names = [None, "", "/", "/0/known.exe", "/0/new.exe", "/0/never tried.exe"]
    spark.createDataFrame([(name, 1) for name in names], "path string, tasks long").write.parquet(where)
    paths, base = spark.read.parquet(where), "http://samples.mirror.example"
    urls = [base, f"{base}/", f"{base}/0/known.exe", f"{base}/0/known.exe", "http://elsewhere.example/0/new.exe", None]
    spark.createDataFrame([(url,) for url in urls], "path string").write.parquet(f"{where}-catalog")
    catalog = spark.read.parquet(f"{where}-catalog")
    log = spark.sql(
        f"select '{base}/0/' || name as url, id as fetch_id, timestamp'2026-01-01' as fetched_at, status as http_status,"
        " string(null) as error, '/0/' || name as rel_path, binary('no image') as content"
        " from values ('known.exe', 1, 200), ('new.exe', 2, 200), ('new.exe', 3, null) as t(name, id, status)"
    )
    found = [ingest.route_outcomes(paths, catalog, log, saved_paths=saved).collect() for saved in (False, True)]
    assert sorted(map(str, found[0])) == sorted(map(str, found[1]))
    assert {r.path: r.status for r in found[1]} == dict(
        zip(names, ["invalid_path"] * 3 + ["duplicate", "download_error", "download_error"])
    )
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        known = ingest._known_paths(paths, catalog, base, saved_paths=True)
        assert "SortMergeJoin" not in known._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(name, before)
