"""Shards of bounded size by extendible hashing.

A shard holds the documents whose id hashes begin with the same bits.
The directory starts with one shard; only shards over the byte limit are
split on another bit, until every one fits.  Growth of the corpus
therefore splits some shards and leaves the others as they are.

Rows that share an id share all 64 bits of its hash; where they alone
exceed the limit, the split goes on with the bits of a second hash, of the
row itself.  A single document over the limit is a shard of its own.

Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, staged, whole_text

DEPTHS = 128
DEPTHS_PER_PASS = 12
# The first ``depth`` bits of the two hashes.
PREFIX = {"p1": "case when depth = 0 then 0L when depth >= 64 then h1 else shiftrightunsigned(h1, 64 - depth) end",
          "p2": "if(depth <= 64, 0L, shiftrightunsigned(h2, 128 - depth))"}
KEY = ["depth", "p1", "p2"]


def _with_prefix(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.expr(rule) for name, rule in PREFIX.items()})


def shard_directory(rows: DataFrame, byte_limit: int) -> DataFrame:
    """``(depth, p1, p2, shard_bytes, shard_rows)`` of every shard of ``rows(h1, h2, n_bytes)``."""
    found, pending, low = [], rows, 0
    fits = f"n_bytes <= {byte_limit} or n_rows = 1 or depth = {DEPTHS}"
    while True:
        high = min(low + DEPTHS_PER_PASS, DEPTHS)
        cells = (_with_prefix(pending.withColumn("depth", F.lit(high))).groupBy(KEY)
                 .agg(F.min("h1").alias("h1"), F.min("h2").alias("h2"),
                      F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows")).drop(*KEY))
        buckets = staged(_with_prefix(cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high)))))
                         .groupBy(KEY).agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows")),
                         "shard-buckets")
        fitting = buckets.where(fits)
        # A bucket whose parent fits was never split off.
        parent = {"depth": "depth - 1", "p1": "if(depth <= 64, shiftrightunsigned(p1, 1), p1)",
                  "p2": "shiftrightunsigned(p2, 1)"}
        below = fitting.select("*", *(F.expr(rule).alias(f"of_{k}") for k, rule in parent.items()))
        found.append(below.join(fitting.selectExpr(*(f"{k} of_{k}" for k in KEY)), [f"of_{k}" for k in KEY], "left_anti")
                     .selectExpr(*KEY, "n_bytes shard_bytes", "n_rows shard_rows"))
        too_large = buckets.where(f"depth = {high} and not ({fits})").select(KEY)
        if too_large.isEmpty():
            return reduce(DataFrame.union, found)
        pending = (_with_prefix(pending.withColumn("depth", F.lit(high)))
                   .join(too_large, KEY, "left_semi").drop(*KEY))
        low = high


def assign_shards(docs: DataFrame, byte_limit: int = 32 << 20) -> DataFrame:
    """``(doc_id, n_bytes, shard_id, shard_bytes)`` for every row of ``docs(doc_id, text)``.

    ``shard_id`` is the number of hash bits and their value.  A missing
    text has no bytes; rows without an id are spread by their row hash;
    repeated rows give repeated results; other columns are ignored.
    """
    rows = staged(docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"),
                              F.xxhash64("doc_id").alias("h1"),
                              F.xxhash64(F.monotonically_increasing_id()).alias("h2")), "document-sizes")
    directory = staged(shard_directory(rows, byte_limit), "shard-directory")
    # At most DEPTHS + 1 numbers; usually two or three.
    depths = sorted(r["depth"] for r in directory.select("depth").distinct().collect()) or [0]
    tried = _with_prefix(rows.withColumn("depth", F.explode(F.array(*map(F.lit, depths)))))
    return tried.join(directory, KEY).select(
        "doc_id", "n_bytes", F.expr("concat_ws('-', depth, hex(p1), if(depth > 64, hex(p2), null))").alias("shard_id"),
        "shard_bytes")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every stored document."""
    return assign_shards(read_table(spark, folder, "documents"))
