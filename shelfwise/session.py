"""Session settings and shared-folder helpers.

``build_session`` gives a session tuned for these jobs; on a cluster the
master and resources come from ``spark-submit`` and only the SQL settings
below are applied.  ``shared_dir`` names work folders under the folder
that the cluster configures in ``spark.checkpoint.dir``, which every
executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# SQL settings the jobs rely on.  Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and turns joins with
# a small measured side into broadcast joins at run time.
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "shelfwise", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Get or create a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SQL_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the running context, where ``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir`` put it.  Jobs that need scratch
    space or lineage cuts refuse to run without it rather than fall back
    to a folder that only one machine can see.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors")
    return folder


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to the shared checkpoint folder and read them back.

    The rows are computed once, survive lost executors, and Spark then
    knows their true size when it plans the joins that follow.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
