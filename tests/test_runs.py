"""Whole runs and reports equal a plain-Python computation over the same small tables."""

import uuid
from collections import Counter, defaultdict

import pytest
from compare import as_multiset

from exeledger.operators import queue_waits
from exeledger.plans import jobs
from exeledger.sources.tables import read_table

VALUES = ("size", "type", "architecture", "number_of_imports", "number_of_exports", "malicious_type")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def plain_requests(spark, folder):
    """Requests served one by one: request_id to queued, stored, known and failed."""
    pools = defaultdict(dict)
    for r in jobs.build_path_pool(spark, folder).collect():
        pools[r.listing][r.pos] = r.path
    known = {r.path for r in read_table(spark, folder, "files_metadata").collect()}
    # Every pool path as a task tells how each file would do on its own.
    paths = jobs.build_path_pool(spark, folder).select("path")
    from exeledger.operators import ingest

    outcomes = ingest.ingest_outcomes(paths, read_table(spark, folder, "files_metadata").limit(0), read_table(spark, folder, "fetch_log"))
    alone = {r.path: (r.url, r.status) for r in outcomes.collect()}
    cursors, report, audit = {"0": 0, "1": 0}, {}, []
    for r in sorted(r for r in jobs.class_quota(spark, folder).collect() if r.valid):
        taken = []
        for listing in "01":
            size, before = len(pools[listing]), cursors[listing]
            start = 0 if before >= size else before
            end = cursors[listing] = min(start + r.quota, size)
            taken += [pools[listing][p] for p in range(start, end)]
            audit.append((r.request_id, listing, size, before, before >= size, end, end - start, end - start < r.quota))
        counts = Counter()
        for path in set(taken):
            url, status = alone[path]
            counts["known" if url in known else "stored" if status == "stored" else "failed"] += 1
        known |= {alone[p][0] for p in taken if alone[p][1] == "stored"}
        report[r.request_id] = (len(taken), counts["stored"], counts["known"], counts["failed"])
    return report, audit


def test_imported_dlls(spark, folder):
    latest = {}
    for r in read_table(spark, folder, "fetch_log").collect():
        if r.url not in latest or (r.fetched_at, r.fetch_id) > (latest[r.url].fetched_at, latest[r.url].fetch_id):
            latest[r.url] = r
    counts = defaultdict(lambda: [0, 0])
    for r in latest.values():
        for name in plain_dlls(bytes(r.content or b"")) if r.http_status == 200 else ():
            counts[name][r.rel_path[1:2] == "1"] += 1
    assert as_multiset(jobs.imported_dll_labels(spark, folder).collect()) == as_multiset((k, *v) for k, v in counts.items())


def plain_dlls(data):
    """Import names found byte by byte, for an image that is valid."""
    from pe_bytes import read_pe

    if not read_pe(data)[0]:
        return set()

    def u(at, width=4):
        return int.from_bytes(data[at : at + width], "little")

    e = u(60)
    o, n_sections = e + 24, u(e + 6, 2)
    table = o + u(e + 20, 2)
    rows = [data[table + 40 * i : table + 40 * i + 40] for i in range(n_sections)]
    sections = [[int.from_bytes(r[k : k + 4], "little") for k in (8, 12, 16, 20)] for r in rows if len(r) == 40]

    def place(rva):
        return next((rva - va + raw for vs, va, rs, raw in sections if rva and va <= rva < va + max(vs, rs)), None)

    directories = o + (96 if u(o, 2) == 0x10B else 112)
    at = place(u(directories + 8)) if u(directories - 4) > 1 and u(directories + 12) else None
    names = set()
    while at is not None and len(data[at : at + 20]) == 20 and any(data[at : at + 20]):
        start = place(u(at + 12))
        if start is not None and b"\0" in data[start:]:
            name = data[start:].split(b"\0")[0]
            if name and all(c < 128 for c in name):
                names.add(name.decode().lower())
        at += 20
    return names


def test_next_attempt_of_a_hot_url(spark):
    # Made-up times in seconds: one URL with nearly all tasks and attempts, some at the same time.
    import random

    rng = random.Random(6)
    tasks = [("/0/hot.exe", rng.randrange(40_000)) for _ in range(3000)] + [("/0/b.exe", 5), ("/0/c.exe", 9), ("/", 1)]
    attempts = [("/0/hot.exe", rng.randrange(36_000)) for _ in range(60)] + [("/0/b.exe", 4), ("/0/c.exe", 90_000)]
    base = "http://samples.mirror.example"
    queue = spark.createDataFrame(tasks, "path string, t long").selectExpr("path", "timestamp_seconds(t) queued_at")
    log = spark.createDataFrame([(base + p, t) for p, t in attempts], "url string, t long").selectExpr(
        "url", "timestamp_seconds(t) fetched_at"
    )
    found = queue_waits.next_attempts(queue, log).selectExpr("url", "unix_seconds(queued_at)", "unix_seconds(attempted_at)")
    want = {
        (base + p, t, min((s for q, s in attempts if q == p and s >= t), default=None)) for p, t in tasks if len(p) > 1
    }
    assert as_multiset(found.collect()) == Counter(want)


class Dripping:
    """Stands in for a server's answer: sends a byte at a time and never ends."""

    def read1(self, size):
        return b"x"
