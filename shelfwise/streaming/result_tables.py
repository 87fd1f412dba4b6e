"""Result tables written by micro-batches.

A micro-batch may be run again after a failure (its output was written
but its completion not yet recorded).  To make that harmless without
ever deleting files, every batch writes a new, uniquely named attempt
folder, and readers use one complete attempt of each batch:

* a *versioned* table holds its full contents in every batch
  (``version=N/attempt=ID``); readers take the newest complete version;
* an *appended* table holds one slice per batch (``batch=N/attempt=ID``);
  readers take one complete attempt of every batch.

An attempt is complete when Spark's commit marker ``_SUCCESS`` exists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _children(spark: SparkSession, path: str, prefix: str) -> list[tuple[str, str]]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append((name[len(prefix):], status.getPath().toString()))
    return out


def _complete_attempt(spark: SparkSession, folder: str) -> str | None:
    for _, attempt in sorted(_children(spark, folder, "attempt=")):
        fs, p = _fs(spark, f"{attempt}/_SUCCESS")
        if fs.exists(p):
            return attempt
    return None


def _write_attempt(df: DataFrame, folder: str) -> str:
    path = f"{folder}/attempt={uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def write_version(df: DataFrame, table: str, version: int) -> str:
    """Write the full contents of a versioned table as ``version``."""
    return _write_attempt(df, f"{table}/version={version:020d}")


class VersionPublisher:
    """Writes versions of one table and prunes the ones it wrote itself.

    A long-running job would otherwise leave one folder per batch.  Only
    versions written through this publisher, in this run, are removed,
    and the newest ``keep`` of them always stay, so readers that just
    picked a version can finish reading it.
    """

    def __init__(self, spark: SparkSession, table: str, keep: int = 2):
        self.spark, self.table, self.keep = spark, table, max(1, keep)
        self.written: list[str] = []

    def publish(self, df: DataFrame, version: int) -> None:
        self.written.append(write_version(df, self.table, version))
        while len(self.written) > self.keep:
            old = self.written.pop(0)
            fs, p = _fs(self.spark, old)
            fs.delete(p, True)
            parent = p.getParent()
            if fs.exists(parent) and len(fs.listStatus(parent)) == 0:
                fs.delete(parent, False)


def latest_version_path(spark: SparkSession, table: str,
                        before: int | None = None) -> str | None:
    """Folder of the newest complete version (below ``before`` if given)."""
    for number, folder in sorted(_children(spark, table, "version="), reverse=True):
        if before is not None and int(number) >= before:
            continue
        attempt = _complete_attempt(spark, folder)
        if attempt:
            return attempt
    return None


def read_latest(spark: SparkSession, table: str, schema=None,
                before: int | None = None) -> DataFrame | None:
    """The newest complete version, or an empty frame of ``schema``
    (None without a schema) when nothing is written yet."""
    path = latest_version_path(spark, table, before)
    if path is not None:
        return spark.read.parquet(path)
    if schema is not None:
        return spark.createDataFrame([], schema)
    return None


def append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write the slice of an appended table for one batch."""
    _write_attempt(df, f"{table}/batch={batch_id:020d}")


def next_batch(spark: SparkSession, table: str) -> int:
    """The number after the last batch of an appended table."""
    return 1 + max((int(number) for number, _ in _children(spark, table, "batch=")), default=-1)


def read_appended(spark: SparkSession, table: str, schema) -> DataFrame:
    """All batches of an appended table, one complete attempt each."""
    paths = [a for a in (_complete_attempt(spark, folder)
                         for _, folder in sorted(_children(spark, table, "batch=")))
             if a]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
