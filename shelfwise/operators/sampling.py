"""Uniform samples of a table.

Review files for analysis are often a fixed share of a larger export,
such as a fifth.  Two samplers are offered: an exact-size one, which returns exactly ``floor(N * f)``
rows, and the ordinary Bernoulli sample behind the histogram estimate.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import shared_dir

# Random keys are integers below 2**53, so bucket edges are exact.
_KEY_RANGE = 1 << 53


def sample_exact_fraction(df: DataFrame, fraction: float = 0.2, seed: int = 42,
                          buckets: int = 4096, final_rows: int = 100_000) -> DataFrame:
    """Exactly ``floor(N * fraction)`` rows, each row equally likely.

    Every row gets a random integer key; the sample is the rows with the
    smallest keys.  Instead of sorting the table, the key range is cut
    into ``buckets`` equal ranges and counted (a small aggregate); the
    range holding the cut is refined the same way until it holds at most
    ``final_rows`` rows, and only that range is ordered.  All rows below
    it are taken as they are, without a shuffle.  The keys depend only
    on the seed and the input's partitioning, so the same seed and input
    give the same rows; ties on the key are broken by row position.
    """
    keyed = df.select("*",
                      (F.rand(seed) * F.lit(float(_KEY_RANGE))).cast("bigint").alias("_key"),
                      F.monotonically_increasing_id().alias("_pos"))
    # Written once: after a shuffle, each pass could deal the keys anew.
    path = shared_dir(df.sparkSession, "keyed-rows")
    keyed.write.parquet(path)
    keyed = df.sparkSession.read.schema(keyed.schema).parquet(path)
    total = keyed.count()
    # The fraction is taken as written in decimal, so 0.29 of 100 rows is 29.
    need = math.floor(Fraction(str(fraction)) * total)
    lo, hi = 0, _KEY_RANGE
    while True:
        width = max(1, -(-(hi - lo) // buckets))
        in_range = keyed.where((F.col("_key") >= lo) & (F.col("_key") < hi))
        # Integer division, so bucket edges agree exactly with the range
        # filters below (a double division could round a key up a bucket).
        bucket = F.expr(f"(_key - {lo}) div {width}").alias("b")
        counts = dict(in_range.groupBy(bucket).count().collect())
        before = 0
        chosen = None
        for b in sorted(counts):
            if before + counts[b] >= need:
                chosen = b
                break
            before += counts[b]
        if chosen is None or need == 0:
            # Everything in range is needed (or nothing is).
            return (keyed.where(F.col("_key") < (hi if need else lo))
                    .drop("_key", "_pos"))
        need -= before
        lo, hi = lo + chosen * width, min(hi, lo + (chosen + 1) * width)
        if counts[chosen] <= final_rows or width == 1:
            break
    below = keyed.where(F.col("_key") < lo)
    cut = (keyed.where((F.col("_key") >= lo) & (F.col("_key") < hi))
           .orderBy("_key", "_pos").limit(need))
    return below.unionByName(cut).drop("_key", "_pos")


def estimate_rating_histogram(reviews: DataFrame, fraction: float = 0.2,
                              seed: int = 42) -> DataFrame:
    """Rating histogram estimated from a Bernoulli sample.

    Each review is kept with probability ``fraction``; the count of
    sampled rows with a user is scaled by ``1 / fraction``.
    """
    return (reviews.sample(withReplacement=False, fraction=fraction, seed=seed)
            .groupBy("rating")
            .agg(F.round(F.count("user_id") / F.lit(fraction)).cast("bigint").alias("est_reviews")))
