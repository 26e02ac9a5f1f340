"""Manifest files and fetched index pages feed the same jobs as the tables."""

import os
import uuid

from exeledger.operators import listing
from exeledger.sources.uploads import fetch_index_pages

# Made-up uploads: names and bodies with awkward line ends.
FILES = {
    "a.txt": "﻿/0/a.exe\r\n/1/b.dll\n\n",
    "b.TXT": "/0/x.exe\n",
    "c.csv": "/0/y.exe\n",
    "d.txt": "/1/c.exe\r\n  \n/1/d.exe",
}


def _write(folder):
    os.makedirs(folder)
    for name, body in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(body)


def test_fetch_index_pages(spark, scratch):
    # Made-up index pages served through file:// URLs.
    site = f"{scratch}/site-{uuid.uuid4().hex[:8]}"
    os.makedirs(f"{site}/0")
    with open(f"{site}/0/00Tree.html", "w") as f:
        f.write('<a href="../">p</a><a href="/">h</a><a href="/0/a.exe">a</a><a href="/0/b.dll">b</a>')
    base = f"file://{site}"
    wanted = spark.createDataFrame(
        [("0", f"{base}/0/00Tree.html"), ("1", f"{base}/1/00Tree.html")], "listing string, url string"
    )
    pages = fetch_index_pages(wanted, base_url=base)
    status = {r.listing: (r.http_status, r.html is not None) for r in pages.collect()}
    assert status["0"] == (200, True) and status["1"][1] is False
    pool = listing.build_path_pool(pages, base_url=base).orderBy("listing", "pos").collect()
    assert [(r.listing, r.pos, r.path) for r in pool] == [("0", 0, "/0/a.exe"), ("0", 1, "/0/b.dll")]
