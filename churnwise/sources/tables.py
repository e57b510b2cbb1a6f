"""Atomic table writes on plain files.

Spark's ``overwrite`` mode deletes the old files before the new ones are
committed, so a job that stops halfway leaves a broken table. Here a table is a
folder of committed versions instead:

* ``write_version`` writes a complete new ``version=<id>`` folder; Spark writes
  ``_SUCCESS`` only after every task has committed, so a folder without it is
  an interrupted attempt and is never read.
* ``read_latest`` reads the newest committed version, so readers always see one
  complete table, and a rerun simply commits a newer one.
* ``append_batch`` / ``read_batches`` do the same for append-only tables: each
  batch is its own committed folder, written at most once per batch id.

Old versions stay until an operator removes them. The only files removed here
are stage folders that ``materialize`` wrote inside a ``staging()`` block of the
same run, once that block is done.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def child_names(spark: SparkSession, path: str, prefix: str, committed: bool = False) -> list[str]:
    """Folders in ``path`` whose names start with ``prefix``, or only those that were written completely."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        child = status.getPath()
        name = child.getName()
        if status.isDirectory() and name.startswith(prefix):
            if not committed or fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                names.append(name)
    return sorted(names)


def _committed_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    return child_names(spark, path, prefix, committed=True)


def file_stamps(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """The data files under ``paths``, each with its size and modification time."""
    found = {}
    for path in paths:
        fs, hpath = _fs(spark, path)
        files = fs.listFiles(hpath, True) if fs.exists(hpath) else None
        while files is not None and files.hasNext():
            file = files.next()
            if not file.getPath().getName().startswith(("_", ".")):
                found[file.getPath().toString()] = f"{file.getLen()}:{file.getModificationTime()}"
    return found


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the data files under ``paths``: equal for unchanged input, different once any file changes."""
    return hashlib.sha1(repr(sorted(file_stamps(spark, paths).items())).encode()).hexdigest()[:16]


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and stream progress.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh private folder, since a machine-local folder is invisible
    to other executors on a cluster.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnwise-"))
    return sc.getCheckpointDir().rstrip("/")


def new_id() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Give a setting of the session another value for the jobs that run inside the block."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def open_files(spark: SparkSession, most: int):
    """Let each task of a write by columns keep up to ``most`` files open inside the block.

    Spark otherwise sorts all rows by these columns first, which spills where a task has many.
    """
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", most)


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed version of the table at ``path``."""
    target = f"{path.rstrip('/')}/version={new_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_latest(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the newest committed version of the table at ``path``."""
    versions = _committed_children(spark, path, "version=")
    if not versions:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {path}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{path.rstrip('/')}/{versions[-1]}")


def has_version(spark: SparkSession, path: str) -> bool:
    return bool(_committed_children(spark, path, "version="))


def batch_written(spark: SparkSession, path: str, batch_id: str) -> bool:
    return bool(_committed_children(spark, path, f"batch={batch_id}."))


def append_batch(df: DataFrame, path: str, batch_id: str | None = None, partition_by: list[str] | None = None) -> bool:
    """Append ``df`` to the table at ``path`` as one committed batch, in folders by the given columns if any.

    With a ``batch_id`` the batch is written at most once: a retry of a batch
    that already committed writes nothing and returns False.
    """
    spark = df.sparkSession
    key = batch_id if batch_id is not None else new_id()
    if batch_id is not None and batch_written(spark, path, key):
        return False
    df.write.mode("errorifexists").partitionBy(*(partition_by or [])).parquet(f"{path.rstrip('/')}/batch={key}.{uuid.uuid4().hex[:8]}")
    return True


def committed_batches(spark: SparkSession, path: str) -> list[str]:
    """Folders of the committed batches of the append-only table at ``path``."""
    return [f"{path.rstrip('/')}/{batch}" for batch in _committed_children(spark, path, "batch=")]


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every committed batch of the append-only table at ``path``."""
    batches = committed_batches(spark, path)
    return spark.read.schema(schema).parquet(*batches) if batches else spark.createDataFrame([], schema)


_REGISTRY = threading.local()


@contextmanager
def staging() -> Iterator[Callable[..., DataFrame]]:
    """Remove the stage folders written by ``materialize`` inside the block when
    it ends. Use it around jobs whose result is read back from a committed
    table, so nothing returned still depends on the stages.

    The block gets a function like ``materialize`` whose result outlives it and
    belongs to the surrounding block, if there is one.
    """
    outer = getattr(_REGISTRY, "made", None)
    inner: list = []

    def keep(df: DataFrame, label: str = "stage") -> DataFrame:
        _REGISTRY.made = outer
        try:
            return materialize(df, label)
        finally:
            _REGISTRY.made = inner

    _REGISTRY.made = inner
    try:
        yield keep
    finally:
        _REGISTRY.made = outer
        for spark, path in inner:
            fs, hpath = _fs(spark, path)
            if fs.exists(hpath):
                fs.delete(hpath, True)


def materialize(df: DataFrame, label: str = "stage", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder, by the given columns if any, and read it back.

    Used where a session-grain frame feeds several branches of a plan: without
    it each branch would replay the whole lineage back to the raw log. The
    written copy also cuts the lineage, so a lost executor costs a re-read,
    not a recomputation.
    """
    spark = df.sparkSession
    target = f"{shared_dir(spark)}/churnwise/stage/{label}-{new_id()}"
    df.write.option("compression", "zstd").partitionBy(*(partition_by or [])).parquet(target)
    made = getattr(_REGISTRY, "made", None)
    if made is not None:
        made.append((spark, target))
    return spark.read.schema(df.schema).parquet(target)
