"""Uploaded files and fetched index pages as DataFrames.

Manifests saved as files are read whole (one row per file) with their name
and modification time from the file metadata, so they feed the same manifest
jobs as the manifests table. Index pages fetched live go through the same
download stage as file bodies and come out as the index page table.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.fetch import DEFAULT_TIMEOUT_S, fetch_contents, http_get
from ..schemas import DEFAULT_BASE_URL


def _manifest_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("manifest_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"),
        F.col("value").alias("body"),
    )


def read_manifest_folder(spark: SparkSession, folder: str, only_txt: bool = True) -> DataFrame:
    """Manifest files below `folder`: manifest_id, file_name, uploaded_at, body.

    With `only_txt`, the listing itself skips names not ending in ``.txt``
    (case-sensitive), so other uploads are never opened.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if only_txt:
        reader = reader.option("pathGlobFilter", "*.txt")
    # text() sets wholetext itself, so it is passed there rather than as an option.
    return _manifest_columns(reader.text(folder, wholetext=True))


def manifest_file_stream(
    spark: SparkSession, folder: str, only_txt: bool = True, max_files: int | None = None
) -> DataFrame:
    """Manifest files as they arrive in `folder`, with the columns of :func:`read_manifest_folder`."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if only_txt:
        reader = reader.option("pathGlobFilter", "*.txt")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # text() sets wholetext itself, so it is passed there rather than as an option.
    return _manifest_columns(reader.text(folder, wholetext=True))


def decode_page(body: bytes | None) -> str | None:
    """The text of a page in the charset that its beginning declares, UTF-8 if none is known."""
    if body is None:
        return None
    declared = re.search(rb"charset\s*=\s*[\"']?([\w-]+)", body[:2048], re.I)
    try:
        return body.decode(declared[1].decode() if declared else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _decode_batch(bodies: pd.Series) -> pd.Series:
    return bodies.map(decode_page)


def fetch_index_pages(
    pages: DataFrame,
    fetcher=http_get,
    timeout: float = DEFAULT_TIMEOUT_S,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Fetch index pages given as (listing, url): the columns of the index page table.

    A page that does not return 200 keeps its status and gets no html, so it
    yields an empty pool rather than an error. Index pages grow with the folders they
    list, so their size has no limit. Bytes that the page's charset can't read are replaced.
    """
    fetched = fetch_contents(pages.select("url"), fetcher, timeout, None, base_url=base_url)
    return pages.join(fetched, "url").select(
        F.xxhash64("url", F.current_timestamp()).alias("page_id"),
        "listing",
        "url",
        "http_status",
        F.current_timestamp().alias("fetched_at"),
        F.when(F.col("http_status") == 200, F.pandas_udf(_decode_batch, "string")("content")).alias("html"),
    )
