"""Session settings the jobs rely on, and where they keep durable scratch data.

Jobs that cut lineage or keep streaming state write below the folder named by
``spark.checkpoint.dir``. On a cluster that folder is shared storage, so a lost
executor never takes intermediate results with it.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from ``spark.checkpoint.dir``.

    When it is unset, a session that runs in one process gets a temporary folder
    of its own. Any other session raises: a machine-local default would not
    survive the loss of the node that wrote it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="exeledger-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage before running this job"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and return the copy.

    Used before appending to a table the plan itself reads, so that the append
    cannot change what the plan computes, and so that a replay after an
    executor loss re-reads the saved rows instead of recomputing upstream work.
    """
    spark = df.sparkSession
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a Parquet table in the shared checkpoint folder and read it back.

    Like `cut_lineage`, but columnar: later steps read only the columns they need.
    The table stays until the checkpoint folder is cleaned or `remove_saved` is called.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _saved_paths[id(table)] = weakref.ref(table), path
    return table


#: Where this process saved which tables.
_saved_paths: dict[int, tuple[weakref.ref, str]] = {}


def remove_saved(table: DataFrame) -> None:
    """Delete the files of a table that `saved` returned in this process, once nothing reads them any more."""
    owner, path = _saved_paths.pop(id(table))
    if owner() is not table:
        raise ValueError("not a table that was saved")
    files, folder = _file_system(table.sparkSession, path)
    files.delete(folder, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when an output that :func:`write_once` or a task file writer finished is at `path`."""
    files, folder = _file_system(spark, path)
    return files.exists(folder)


def _file_system(spark: SparkSession, path: str) -> tuple:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def local_folder(spark: SparkSession, path: str) -> str | None:
    """Create `path` and return its plain name if it is on a disk that all machines mount, else None."""
    files, folder = _file_system(spark, path)
    where = files.makeQualified(folder).toUri()
    if where.getScheme() != "file":
        return None
    files.mkdirs(folder)
    return where.getPath()


def write_once(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Write `df` as Parquet at `path` unless a finished write is already there.

    Outputs keyed by a run or micro-batch id are deterministic, so a replay
    that finds its output complete keeps it; nothing already written is ever
    replaced or removed. Rows are written to a folder of this attempt, hidden from
    readers, which takes its final name when it is whole. An interrupted attempt
    leaves such a folder behind and no rows. Returns True when this call wrote.
    """
    spark = df.sparkSession
    if is_complete(spark, path):
        return False
    attempt = attempt_path(path)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    finish(spark, attempt, path)
    return True


def attempt_path(path: str) -> str:
    """A hidden folder beside `path` for one attempt at writing it."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_attempt-{uuid.uuid4().hex[:12]}-{name.replace('=', '-')}"


def finish(spark: SparkSession, attempt: str, path: str) -> None:
    """Give a whole `attempt` its final name."""
    files, folder = _file_system(spark, path)
    if not files.rename(_file_system(spark, attempt)[1], folder):
        raise RuntimeError(f"could not move {attempt} to {path}")
