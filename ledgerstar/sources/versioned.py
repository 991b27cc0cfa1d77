"""Tables stored as immutable snapshot folders.

A table folder holds one sub-folder per committed version (``v<epoch ms>-<random>``); the table is
its newest version that Spark finished writing (the ``_SUCCESS`` marker). Replacing a table writes
a new version; nothing already written is modified or deleted, so a reader never sees a half-written
table, an interrupted write is simply ignored, and a rerun starts from the last good version.
Old versions can be expired by an operator's retention job.

Listing uses the Hadoop FileSystem API of the session, so the same code works on local disks,
HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

_PREFIX = "v"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Paths of the committed versions of a table, oldest first."""
    fs, hpath, jvm = _fs_and_path(spark, table_dir)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append((name, status.getPath().toString()))
    return [p for _, p in sorted(out)]


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version of a table, or None when there is none yet."""
    path = latest_version(spark, table_dir)
    return spark.read.parquet(path) if path else None


def new_version_path(spark: SparkSession, table_dir: str, tag: str | None = None) -> str:
    """A path that sorts after every committed version, even if this machine's clock is behind."""
    last = latest_version(spark, table_dir)
    number = int(last.rstrip("/").rpartition("/")[2][len(_PREFIX):].partition("-")[0]) if last else 0
    suffix = tag or uuid.uuid4().hex[:8]
    return f"{table_dir.rstrip('/')}/{_PREFIX}{max(number + 1, int(time.time() * 1000)):013d}-{suffix}"


def partition_folders(spark: SparkSession, table_dir: str, column: str, values: list[str] | None = None) -> list[str]:
    """Folders with ``column`` at one of ``values`` (None: at any) in all committed versions of an append-only log."""
    committed = {p.rstrip("/").rpartition("/")[2] for p in committed_versions(spark, table_dir)}
    if not committed or values == []:
        return []
    wanted = "*" if values is None else "{" + ",".join(values) + "}"
    fs, _, jvm = _fs_and_path(spark, table_dir)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{_PREFIX}*/{column}={wanted}"))
    return sorted(s.getPath().toString() for s in found if s.getPath().getParent().getName() in committed)


def has_tag(spark: SparkSession, table_dir: str, tag: str) -> bool:
    """Whether a committed version carries ``tag`` (used to make streaming batch writes idempotent)."""
    return any(p.rstrip("/").endswith(f"-{tag}") for p in committed_versions(spark, table_dir))


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                  sort_within: list[str | Column] | None = None, tag: str | None = None) -> str:
    """Write ``df`` as a new version of the table and return its path.

    With ``partition_by`` the files are laid out in ``key=value`` folders; ``sort_within`` sorts
    the rows inside each written file. ``tag`` names the version (for example a batch id).
    """
    path = new_version_path(df.sparkSession, table_dir, tag)
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*(partition_by or []), *sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
