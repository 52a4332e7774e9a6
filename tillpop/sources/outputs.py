"""Versioned output folders.

Every write goes to a new version folder below a base folder, named so that
versions sort by creation time.  A version is complete once Spark's commit
marker (``_SUCCESS``) is in it; readers take the newest complete version.  A
rerun therefore replaces the visible result without appending to it, a run
stopped half-way leaves nothing visible, and nothing is ever deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_SUCCESS"


def new_version_path(base: str) -> str:
    """A fresh, never-used version folder below ``base``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    """Complete version folders below ``base``, oldest first."""
    hpath, fs = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("v"):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, COMMIT_MARKER)
            if fs.exists(marker):
                found.append(f"{base.rstrip('/')}/{child.getName()}")
    return sorted(found)


def latest_version(spark: SparkSession, base: str) -> str | None:
    """The newest complete version folder below ``base``, or None."""
    versions = committed_versions(spark, base)
    return versions[-1] if versions else None


def write_text_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write the single string column of ``df`` as text into a new version."""
    path = new_version_path(base)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return path


def write_parquet_version(df: DataFrame, base: str, partition_by: list[str] | None = None,
                          open_folders: int = 0) -> str:
    """Write ``df`` as Parquet into a new version; returns its folder.

    Spark sorts the rows of a task by ``partition_by`` to write one folder after the other.  Up to
    ``open_folders`` folders are written side by side instead, which holds no rows back.
    """
    path = new_version_path(base)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous = df.sparkSession.conf.get(key)
    df.sparkSession.conf.set(key, str(open_folders or previous))
    try:
        writer.parquet(path)
    finally:
        df.sparkSession.conf.set(key, previous)
    return path
