"""Anchors are found by HTML parsing, in document order."""

from exeledger.operators import listing
from exeledger.sources.html_links import anchor_hrefs

# Made-up index page with the awkward markup index pages carry.
PAGE = """<html><body>
<a name="top"></a> <a href="">(empty)</a>
<a href="../">Parent</a> <A HREF='/'>Home</A>
<!-- <a href="/0/old.exe">old</a> -->
<script>var s = '<a href="/0/script.exe">';</script>
<a href=/0/bare.exe>bare</a>
<a class="f" href="/0/a&amp;b.exe">amp</a>
<a href="/0/q&quot;x.dll">quot</a><a href="/0/it&#39;s.exe">apos</a>
<a href="/0/a&amp;b.exe">again</a>
<a href="/1/other.exe">other class</a>
<a href=" /0/spaced.exe ">spaced</a>
<a href>bare attribute</a>
</body></html>"""


def test_anchor_hrefs():
    assert anchor_hrefs(PAGE) == [
        None, "", "../", "/", "/0/bare.exe", "/0/a&b.exe", '/0/q"x.dll', "/0/it's.exe",
        "/0/a&b.exe", "/1/other.exe", " /0/spaced.exe ", "",
    ]
    assert anchor_hrefs(None) is None


def test_pool_skips_two_navigation_links_and_keeps_repeats(spark):
    base = "http://samples.mirror.example"
    pages = spark.createDataFrame(
        [
            (1, "0", f"{base}/0/00Tree.html", 200, "2026-03-01 00:00:00", PAGE),
            (2, "0", f"{base}/0/00Tree.html", 503, "2026-03-02 00:00:00", None),
            (3, "1", f"{base}/1/00Tree.html", 200, "2026-03-01 00:00:00", '<a href="../">p</a><a href="/">h</a>'),
        ],
        "page_id long, listing string, url string, http_status int, fetched_at string, html string",
    ).withColumn("fetched_at", __import__("pyspark.sql.functions", fromlist=["x"]).to_timestamp("fetched_at"))
    # The latest fetch of class 0 failed, so its pool is empty; class 1 lists nothing.
    assert listing.build_path_pool(pages).count() == 0
    pool = listing.skip_navigation(pages.where("page_id = 1")).orderBy("pos").collect()
    assert [r.path for r in pool] == [
        "/0/bare.exe", "/0/a&b.exe", '/0/q"x.dll', "/0/it's.exe", "/0/a&b.exe", "/1/other.exe", " /0/spaced.exe ",
    ]
    assert [r.pos for r in pool] == list(range(7))
    status = {r.page_id: (r.usable, r.n_paths) for r in listing.index_fetch_status(pages).collect()}
    assert status == {1: (True, 7), 2: (False, 0), 3: (True, 0)}


def _plain_pool(html):
    links = [h for h in anchor_hrefs(html) if h]
    return links[2:]


def test_refresh_diff_and_pool_match_plain_python(spark, sf001):
    base = "http://samples.mirror.example"
    pages = spark.read.parquet(f"{sf001}/index_pages.parquet")
    rows = pages.collect()
    want_diff, want_pool = set(), set()
    for c in ("0", "1"):
        mains = sorted(
            (r for r in rows if r.url == f"{base}/{c}/00Tree.html"), key=lambda r: (r.fetched_at, r.page_id)
        )
        if mains and mains[-1].http_status == 200 and mains[-1].html is not None:
            want_pool |= {(c, i, p) for i, p in enumerate(_plain_pool(mains[-1].html))}
        ok = [r for r in mains if r.http_status == 200 and r.html is not None]
        if len(ok) >= 2:
            new, old = set(_plain_pool(ok[-1].html)), set(_plain_pool(ok[-2].html))
            want_diff |= {(c, p, "added") for p in new - old} | {(c, p, "removed") for p in old - new}
    got_diff = {tuple(r) for r in listing.pool_refresh_diff(pages).collect()}
    got_pool = {tuple(r) for r in listing.build_path_pool(pages).collect()}
    assert got_diff == want_diff
    assert got_pool == want_pool
