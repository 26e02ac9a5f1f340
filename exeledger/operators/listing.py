"""From fetched index pages to ordered pools of relative paths.

A pool is the list of links on a class's main index page, in document order,
minus the first two non-empty links (parent and home folder). Order is kept as
an explicit ``pos`` column taken from ``posexplode``, so no job ever needs a
window over a whole class: every later step filters or joins on ``pos``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.paths import malicious_label
from ..schemas import DEFAULT_BASE_URL
from ..sources.html_links import hrefs

# Links at the top of every index page that point to the parent and home folders.
NAVIGATION_LINKS = 2
LISTINGS = ("0", "1")


def usable(pages: DataFrame):
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def link_extract(pages: DataFrame) -> DataFrame:
    """One row per a element of every usable page: page_id, pos, href."""
    return (
        pages.where(usable(pages))
        .select("page_id", F.posexplode(hrefs(F.col("html"))).alias("pos", "href"))
        .withColumn("pos", F.col("pos").cast("long"))
    )


def _non_empty_hrefs(pages: DataFrame, keep=("page_id",)) -> DataFrame:
    """Pages with the array of their non-empty hrefs, in document order."""
    return pages.where(usable(pages)).select(
        *keep, F.filter(hrefs(F.col("html")), lambda h: h != "").alias("links")
    )


def href_filter(pages: DataFrame) -> DataFrame:
    """Anchors with a non-empty href, renumbered: page_id, pos, href."""
    return _non_empty_hrefs(pages).select(
        "page_id", F.posexplode("links").alias("pos", "href")
    ).withColumn("pos", F.col("pos").cast("long"))


def skip_navigation(pages: DataFrame) -> DataFrame:
    """Non-empty links after the first two: page_id, listing, pos (from 0), path."""
    return (
        _non_empty_hrefs(pages, keep=("page_id", "listing"))
        .select("page_id", "listing", F.posexplode("links").alias("pos", "path"))
        .where(F.col("pos") >= NAVIGATION_LINKS)
        .select(
            "page_id",
            "listing",
            (F.col("pos") - NAVIGATION_LINKS).cast("long").alias("pos"),
            "path",
        )
    )


def index_fetch_status(pages: DataFrame) -> DataFrame:
    """Per fetched page: page_id, listing, url, http_status, usable, n_paths."""
    ok = usable(pages)
    n_links = F.size(F.filter(hrefs(F.col("html")), lambda h: h != ""))
    return pages.select(
        "page_id",
        "listing",
        "url",
        "http_status",
        ok.alias("usable"),
        F.when(ok, F.greatest(n_links - NAVIGATION_LINKS, F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("n_paths"),
    )


def main_index_url(listing: str, base_url: str = DEFAULT_BASE_URL) -> str:
    return f"{base_url}/{listing}/00Tree.html"


def _main_index_fetches(pages: DataFrame, base_url: str) -> DataFrame:
    """Fetches of a class's main index page; the class is taken from the URL."""
    cls = F.lit(None).cast("string")
    for c in LISTINGS:
        cls = F.when(F.col("url") == main_index_url(c, base_url), F.lit(c)).otherwise(cls)
    return pages.where(F.col("url").isin(*[main_index_url(c, base_url) for c in LISTINGS])).withColumn(
        "listing", cls
    )


def main_listings(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Every usable fetch of a class's main index page: listing, fetched_at, page_id and paths, an array."""
    mains = _main_index_fetches(pages, base_url)
    return _non_empty_hrefs(mains, keep=("listing", "fetched_at", "page_id")).select(
        "listing", "fetched_at", "page_id", F.slice("links", F.lit(NAVIGATION_LINKS + 1), F.size("links")).alias("paths")
    )


def listed_times(listings: DataFrame, sightings: DataFrame) -> DataFrame:
    """When each path was first listed and when it was gone: listing, path, first_listed_at, gone_at.

    `listings` holds every fetch (listing, fetched_at, page_id), and `sightings` the first and last of
    them, as structs, that list a path, in any number of rows. A path of the latest fetch is not gone.
    """
    spans = sightings.groupBy("listing", "path").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    fetches = Window.partitionBy("listing").orderBy("fetched_at", "page_id")
    ends = listings.distinct().select(
        "listing", F.struct("fetched_at", "page_id").alias("last"), F.lead("fetched_at").over(fetches).alias("gone_at")
    )
    return spans.join(ends, ["listing", "last"]).select(
        "listing", "path", F.col("first.fetched_at").alias("first_listed_at"), "gone_at"
    )


def latest_main_pages(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The latest fetch of each class's main index page (any status).

    Columns: listing, page_id, http_status, html. A class whose main page was
    never fetched has no row.
    """
    mains = _main_index_fetches(pages, base_url)
    latest = mains.groupBy("listing").agg(
        F.max(F.struct("fetched_at", "page_id")).alias("k")
    ).select("listing", F.col("k.page_id").alias("page_id"))
    return mains.join(latest, ["listing", "page_id"]).select(
        "listing", "page_id", "http_status", "html"
    )


def latest_index_fetches(pages: DataFrame) -> DataFrame:
    """The latest fetch of every index page URL: listing, url, page_id, http_status, usable, html.

    A failed fetch keeps its status and yields no html, so it gives no paths.
    """
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("k")).select(
        "url", F.col("k.page_id").alias("page_id")
    )
    return pages.join(latest, ["url", "page_id"]).select(
        "listing",
        "url",
        "page_id",
        "http_status",
        usable(pages).alias("usable"),
        F.when(usable(pages), F.col("html")).alias("html"),
    )


def build_path_pool(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Each class's ordered pool: listing, pos, path.

    Built from the latest fetch of the class's main index page; a fetch that
    failed gives an empty pool.
    """
    return skip_navigation(latest_main_pages(pages, base_url)).select("listing", "pos", "path")


def pool_sizes(pool: DataFrame) -> DataFrame:
    """listing, size for each class with a non-empty pool."""
    return pool.groupBy("listing").agg(F.count(F.lit(1)).alias("pool_size"))


def take_slice(pool: DataFrame, cursor: int, quota: int) -> DataFrame:
    """Pool rows with cursor <= pos < cursor + quota, per class independently."""
    return pool.where((F.col("pos") >= cursor) & (F.col("pos") < cursor + quota))


def remainder(pool: DataFrame, cursor: int, quota: int) -> DataFrame:
    """Pool rows after a take of `quota` from `cursor`: pos >= cursor + quota."""
    return pool.where(F.col("pos") >= cursor + quota)


def pool_refresh_diff(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Paths the newest main-index fetch adds to or removes from the one before.

    Columns: listing, path, change ('added' or 'removed'). The two latest
    usable fetches per class are found with aggregates over (fetched_at,
    page_id); their links are parsed once and a single grouping by (listing,
    path) tells which of the two pages list each path.
    """
    mains = _main_index_fetches(pages, base_url).where(usable(pages))
    keyed = mains.select("listing", "page_id", F.struct("fetched_at", "page_id").alias("k"))
    last = keyed.groupBy("listing").agg(F.max("k").alias("last"))
    prev = (
        keyed.join(last, "listing")
        .where(F.col("k") < F.col("last"))
        .groupBy("listing")
        .agg(F.max("k").alias("prev"))
    )
    roles = last.join(prev, "listing").select(
        "listing",
        F.explode(
            F.array(
                F.struct(F.col("last.page_id").alias("page_id"), F.lit(True).alias("is_new")),
                F.struct(F.col("prev.page_id").alias("page_id"), F.lit(False).alias("is_new")),
            )
        ).alias("r"),
    ).select("listing", "r.page_id", "r.is_new")
    links = skip_navigation(mains.join(roles.select("listing", "page_id"), ["listing", "page_id"], "left_semi"))
    seen = (
        links.join(roles, ["listing", "page_id"])
        .groupBy("listing", "path")
        .agg(F.max("is_new").alias("in_new"), F.max(~F.col("is_new")).alias("in_old"))
    )
    change = F.when(F.col("in_new") & ~F.col("in_old"), F.lit("added")).when(
        F.col("in_old") & ~F.col("in_new"), F.lit("removed")
    )
    return seen.select("listing", "path", change.alias("change")).where(F.col("change").isNotNull())


def pool_label_mismatch(pool: DataFrame) -> DataFrame:
    """Pool rows whose path-derived label differs from the class of their pool."""
    path_label = malicious_label(F.col("path"))
    pool_label = F.when(F.col("listing") == "1", "malicious").otherwise("clean")
    return pool.withColumn("path_label", path_label).where(
        F.col("path_label") != pool_label
    ).select("listing", "pos", "path", "path_label")
