"""The insert-only catalog: lookups, new ids, constraint rules and merging.

The catalog is keyed by the full URL in ``path``. Lookups are semi and anti
joins on that key, so the check against the catalog is one shuffle (or a
broadcast of the smaller side, chosen by adaptive execution from measured
sizes) rather than a query per path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import ARCHITECTURES, CATALOG_COLUMNS, CATALOG_SCHEMA, FILE_TYPES, LABELS

MAX_SIGNED_INT32 = 2**31 - 1

# Constraint reasons, in the order they are checked.
REASON_ARCHITECTURE = "unsupported_architecture"
REASON_SIZE = "size_overflow"
REASON_TYPE = "invalid_type"


def known_urls(urls: DataFrame, catalog: DataFrame) -> DataFrame:
    """URLs (column ``url``) that the catalog holds, with that row's id."""
    return urls.join(
        catalog.select(F.col("path").alias("url"), "id"), "url", "inner"
    )


def new_urls(urls: DataFrame, catalog: DataFrame) -> DataFrame:
    """URLs (column ``url``) that the catalog does not hold."""
    return urls.join(catalog.select(F.col("path").alias("url")), "url", "left_anti")


def constraint_reason(size, architecture, file_type):
    """First catalog rule a metadata record breaks, or null when it may be stored."""
    return (
        F.when(architecture.isNull() | ~architecture.isin(*ARCHITECTURES), F.lit(REASON_ARCHITECTURE))
        .when(size > MAX_SIGNED_INT32, F.lit(REASON_SIZE))
        .when(file_type.isNull() | ~file_type.isin(*FILE_TYPES), F.lit(REASON_TYPE))
    )


def to_catalog_row(metadata: DataFrame) -> DataFrame:
    """Cast checked metadata to the catalog's column types (size becomes int)."""
    return metadata.select(
        "path",
        F.col("size").cast("int").alias("size"),
        "type",
        "architecture",
        F.col("number_of_imports").cast("int").alias("number_of_imports"),
        F.col("number_of_exports").cast("int").alias("number_of_exports"),
        "malicious_type",
    )


def assign_ids(rows: DataFrame, start_after, buckets: int | None = None) -> DataFrame:
    """Add an ``id`` column, unique and above ``start_after``, to rows with distinct paths.

    A row's bucket is a hash of its path and its rank is its place by path
    inside the bucket; its id is ``start_after + 1 + (rank - 1) * buckets +
    bucket``. Ids depend only on the data, never on how tasks were scheduled,
    so a recomputed or replayed partition gets the same ids, and no count has
    to be gathered first: one pass, nothing collected. Paths hash evenly, so
    ids stay close to dense (the largest is about ``start_after`` plus the
    row count plus one bucket's spread).
    """
    spark = rows.sparkSession
    n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bucket = F.pmod(F.xxhash64("path"), F.lit(n))
    rank = F.row_number().over(Window.partitionBy("__b").orderBy("path"))
    base = F.lit(int(start_after or 0) + 1).cast("long")
    return (
        rows.withColumn("__b", bucket)
        .withColumn("id", base + (rank - 1) * F.lit(n).cast("long") + F.col("__b"))
        .drop("__b")
    )


def max_id(catalog: DataFrame) -> int:
    value = catalog.agg(F.max("id")).first()[0]
    return int(value or 0)


def merge_new(catalog: DataFrame, staged: DataFrame) -> DataFrame:
    """The catalog plus staged rows whose path it lacks, each with a fresh id.

    Existing rows are never changed; staged paths are taken once each.
    """
    fresh = new_urls(
        staged.dropDuplicates(["path"]).withColumnRenamed("path", "url"), catalog
    ).withColumnRenamed("url", "path")
    numbered = assign_ids(fresh, max_id(catalog)).select(*CATALOG_COLUMNS)
    return catalog.select(*CATALOG_COLUMNS).unionByName(numbered)


def empty_catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CATALOG_SCHEMA)


def create_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Create an empty typed Parquet catalog at `location` unless one exists.

    ``mode("ignore")`` leaves an existing catalog exactly as it is.
    """
    empty_catalog(spark).write.mode("ignore").parquet(location)
    return spark.read.parquet(location).select(*CATALOG_COLUMNS)


def append_new(spark: SparkSession, staged: DataFrame, location: str, compared: DataFrame | None = None) -> int:
    """Insert staged rows whose path the catalog at `location` lacks; return how many.

    The rows to insert are saved before the append, so the append cannot feed
    back into the anti-join that chose them. A small table of staged rows is sent to the
    catalog's files, which then aren't shuffled. One writer at a time.

    `compared` is the catalog as read when the staged rows were found to be new. If it still has
    the same files, they aren't looked up again.
    """
    from ..session import cut_lineage

    catalog = create_catalog(spark, location)
    fresh = staged.dropDuplicates(["path"])
    if compared is None or set(compared.inputFiles()) != set(catalog.inputFiles()):
        held = catalog.select("path").join(staged.select("path"), "path", "left_semi")
        fresh = fresh.join(held, "path", "left_anti")
    numbered = cut_lineage(assign_ids(fresh, 0).select(*CATALOG_COLUMNS))
    count = numbered.count()
    if count:
        numbered.withColumn("id", F.col("id") + max_id(catalog)).write.mode("append").parquet(location)
    return count
