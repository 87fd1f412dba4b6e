"""Reading stored tables and staging intermediate ones for the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root, shared_dir, staged

__all__ = ["FILTER_CELLS", "read_table", "staged", "bucketed", "cut_lineage", "limit_batches", "whole_text", "with_fields"]

# Rows of the small tables of hash cells that are broadcast ahead of a join, to
# keep rows without a partner out of its shuffle.  They never hold more.
FILTER_CELLS = 1 << 20
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def bucketed(df: DataFrame, key: str) -> Iterator[DataFrame]:
    """The rows written in buckets by a key, which several joins and groupings can then use unshuffled.

    The table stays in the catalog for the length of the block.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = shared_dir(spark, "buckets")
    name = "buckets_" + path.rsplit("-", 1)[-1]
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint into the shared folder; the files go once nothing refers to them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def limit_batches(spark: SparkSession, size: str = "4m") -> None:
    """Send rows to Python workers in batches of about ``size``, however long their texts are.

    Spark's own limit is 10,000 rows or 64 MB, which each task holds several
    times over, in the executor and in its worker.  The setting stays in the
    session, as rows are computed when a result is used.  A limit that the
    session has already is left alone.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, size)


def whole_text(column: str = "text"):
    """The text, a missing one as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def with_fields(df: DataFrame, found: Column, names: list[str]) -> DataFrame:
    """``df`` with the named fields of a struct as columns, in place of columns with these names."""
    taken, name = {c.lower() for c in df.columns}, "_found"
    while name in taken:
        name += "_"
    return df.withColumn(name, found).withColumns({n: F.col(name)[n] for n in names}).drop(name)
