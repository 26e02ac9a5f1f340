"""The catalog in a relational database, reached through Spark's JDBC source.

The table declares what Parquet cannot: a primary key on ``id``, a unique
``path`` and the enum checks. Reads are split on ``id`` ranges so they run in
parallel, and filters on the result are pushed into the database's WHERE
clause. Appends insert only paths the table lacks; a key conflict fails the
write (and with it the micro-batch, so it is replayed) rather than dropping
rows silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog as cat
from ..schemas import ARCHITECTURES, CATALOG_COLUMNS, FILE_TYPES, LABELS


def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def catalog_ddl(table: str) -> str:
    """CREATE TABLE statement for the catalog, in portable SQL."""
    return (
        f"CREATE TABLE {table} ("
        "id BIGINT NOT NULL PRIMARY KEY, "
        "path VARCHAR(4096) NOT NULL UNIQUE, "
        "size INTEGER NOT NULL, "
        f"type VARCHAR(3) NOT NULL CHECK (type IN ({_in(FILE_TYPES)})), "
        f"architecture VARCHAR(3) CHECK (architecture IN ({_in(ARCHITECTURES)})), "
        "number_of_imports INTEGER NOT NULL, "
        "number_of_exports INTEGER NOT NULL, "
        f"malicious_type VARCHAR(9) NOT NULL CHECK (malicious_type IN ({_in(LABELS)})))"
    )


def _connect(spark: SparkSession, url: str, properties: dict):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        if k != "driver":
            props.setProperty(k, v)
    if properties and properties.get("driver"):
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def create_catalog_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> bool:
    """Create the catalog table unless it exists; return True if it was created."""
    conn = _connect(spark, url, properties or {})
    try:
        meta = conn.getMetaData()
        for name in (table, table.upper(), table.lower()):
            rs = meta.getTables(None, None, name, None)
            if rs.next():
                return False
        stmt = conn.createStatement()
        stmt.execute(catalog_ddl(table))
        stmt.close()
        return True
    finally:
        conn.close()


def read_catalog_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict | None = None, partitions: int = 8
) -> DataFrame:
    """The catalog table, read in `partitions` parallel ranges of id.

    Column names come back in lower case whatever case the database folds
    unquoted identifiers to.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo_id, MAX(id) AS hi_id FROM {table}) b", properties=props).first()
    if bounds is None or bounds[0] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(
            url,
            table,
            column="id",
            lowerBound=int(bounds[0]),
            upperBound=int(bounds[1]) + 1,
            numPartitions=max(1, partitions),
            properties=props,
        )
    return df.toDF(*[c.lower() for c in df.columns]).select(*CATALOG_COLUMNS)


def append_new_jdbc(
    spark: SparkSession,
    staged: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = 1000,
) -> int:
    """Insert staged metadata rows whose path the table lacks; return how many.

    One writer at a time: ids continue above the table's current maximum.
    """
    from ..session import cut_lineage

    create_catalog_jdbc(spark, url, table, properties)
    current = read_catalog_jdbc(spark, url, table, properties)
    fresh = cat.new_urls(staged.dropDuplicates(["path"]).withColumnRenamed("path", "url"), current).withColumnRenamed(
        "url", "path"
    )
    rows = cut_lineage(cat.assign_ids(fresh, cat.max_id(current)).select(*CATALOG_COLUMNS))
    count = rows.count()
    if count:
        rows.write.option("batchsize", str(batch_size)).option("isolationLevel", "READ_COMMITTED").jdbc(
            url, table, mode="append", properties=dict(properties or {})
        )
    return count
