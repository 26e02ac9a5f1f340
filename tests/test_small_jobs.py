"""Jobs with little logic of their own equal a plain-Python computation over the same small tables."""

import math
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pytest
from compare import as_multiset
from pe_bytes import read_pe

from exeledger.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


class Anchors(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.found = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.found.append(next((value for name, value in attrs if name == "href"), None))


def test_links_of_index_pages(spark, folder):
    pages = {r.page_id: Anchors(r.html).found for r in table(spark, folder, "index_pages") if r.http_status == 200 and r.html}
    links = jobs.link_extract(spark, folder).collect()
    assert as_multiset((r.page_id, r.pos, r.href or "") for r in links) == as_multiset(
        (page, n, href or "") for page, found in pages.items() for n, href in enumerate(found)
    )
    filled = {page: [h for h in found if h] for page, found in pages.items()}
    assert as_multiset(jobs.href_filter(spark, folder).collect()) == as_multiset(
        (page, n, href) for page, found in filled.items() for n, href in enumerate(found)
    )


def test_pool_labels_and_merged_queue(spark, folder):
    pool = jobs.build_path_pool(spark, folder).collect()
    label = {True: "malicious", False: "clean"}
    assert as_multiset(jobs.pool_label_mismatch(spark, folder).collect()) == as_multiset(
        (r.listing, r.pos, r.path, label[r.path[1:2] == "1"]) for r in pool if (r.path[1:2] == "1") != (r.listing == "1")
    )
    taken = jobs.queue_balanced_batches(spark, folder).collect()
    lines = jobs.queue_manifest_tasks(spark, folder).collect()
    assert as_multiset(jobs.task_union(spark, folder).collect()) == as_multiset(
        [(label[r.listing == "1"], r.request_id, r.pos, r.path) for r in taken]
        + [("manifest", r.manifest_id, r.line_no, r.path) for r in lines]
    )


def test_architectures_in_scope_and_fetched_contents(spark, folder):
    log = table(spark, folder, "fetch_log")
    facts = {r.fetch_id: read_pe(bytes(r.content)) for r in log if r.http_status == 200 and r.content is not None}
    names = {0x14C: "x32", 0x8664: "x64"}
    assert as_multiset(jobs.architecture_filter(spark, folder).collect()) == as_multiset(
        (k, f[1], names[f[1]]) for k, f in facts.items() if f[0] and f[1] in names
    )
    latest = {r.url: r for r in sorted(log, key=lambda r: (r.fetched_at, r.fetch_id))}
    got = {r.url: r for r in jobs.content_fetch(spark, folder).collect()}
    assert got.keys() == {r.url for r in jobs.new_paths(spark, folder).collect()}
    for url, r in got.items():
        old = latest.get(url)
        assert r.http_status == (old and old.http_status)
        assert r.content == (bytes(old.content or b"") if old and old.http_status == 200 else None)
        assert r.http_status == 200 or r.error


def test_approximate_reports_are_near(spark, folder):
    days = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/task_queue.parquet").where("path is not null").selectExpr(
        "path", "date_from_unix_date(cast(floor(unix_micros(queued_at) / 86400000000) as int)) day"
    ).collect():
        days[r.day].add(r.path)
    found = dict(map(tuple, jobs.approx_distinct_task_urls(spark, folder).collect()))
    assert found.keys() == days.keys() and all(abs(found[d] - len(p)) <= 0.1 * len(p) for d, p in days.items())
    sizes = defaultdict(list)
    for r in table(spark, folder, "files_metadata"):
        if r.architecture is not None:
            sizes[r.malicious_type, r.architecture].append(r.size)
    rows = jobs.approx_size_quantiles(spark, folder).collect()
    assert {(r.malicious_type, r.architecture): r.files for r in rows} == {k: len(v) for k, v in sizes.items()}
    for r in rows:
        group = sorted(sizes[r.malicious_type, r.architecture])
        for value, share in ((r.p50_size, 0.5), (r.p90_size, 0.9)):
            # With fewer than a hundred files, the rank has to be exact.
            assert value == group[math.ceil(share * len(group)) - 1]


def test_samples_hold_catalog_rows_of_each_label(spark, folder):
    catalog = {r.id: r for r in table(spark, folder, "files_metadata")}
    sample = jobs.catalog_sample_per_class(spark, folder).collect()
    assert len({r.id for r in sample}) == len(sample)
    assert all(catalog[r.id].path == r.path for r in sample)
    labels = Counter(r.malicious_type for r in catalog.values())
    assert Counter(r.malicious_type for r in sample) == {k: min(100, n) for k, n in labels.items()}


def test_classifier_ranks_malicious_files_above_clean_ones(spark, data_root):
    rows = jobs.malicious_classifier(spark, f"{data_root}/sf0.1").collect()
    bad, good = ([r.p_malicious for r in rows if (r.path.split("example")[1][1:2] == "1") == side] for side in (True, False))
    wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
    assert wins / (len(bad) * len(good)) >= 0.75
