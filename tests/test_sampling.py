"""Samples: exact size, rows drawn from the input, repeatable, unbiased enough."""

import math
import os

from pyspark.sql import functions as F

from shelfwise.operators.sampling import estimate_rating_histogram, sample_exact_fraction
from shelfwise.plans import reports


def test_exact_sample_size_and_membership(spark, sf_dir):
    reviews = spark.read.parquet(os.path.join(sf_dir, "reviews.parquet"))
    total = reviews.count()
    sample = sample_exact_fraction(reviews, 0.2, seed=7)
    assert sample.count() == math.floor(total * 0.2)
    assert sample.columns == reviews.columns
    assert sample.exceptAll(reviews).count() == 0
    again = sample_exact_fraction(reviews, 0.2, seed=7)
    assert sample.exceptAll(again).count() == 0


def test_exact_sample_refines_when_buckets_are_coarse(spark):
    # 5000 made-up rows, many exact repeats, cut with very few buckets so
    # the cut is refined several times.
    rows = spark.range(5000).select((F.col("id") % 37).alias("k"))
    sample = sample_exact_fraction(rows, 0.31, seed=3, buckets=4, final_rows=10)
    assert sample.count() == math.floor(5000 * 0.31)
    assert sample.exceptAll(rows).count() == 0


def test_exact_sample_edges(spark):
    rows = spark.range(10)
    assert sample_exact_fraction(rows, 0.0, seed=1).count() == 0
    assert sample_exact_fraction(rows, 1.0, seed=1).count() == 10
    assert sample_exact_fraction(rows, 0.25, seed=1).count() == 2


def test_each_row_is_about_equally_likely(spark):
    rows = spark.range(2000)
    hits = None
    for seed in range(10):
        picked = sample_exact_fraction(rows, 0.5, seed=seed).select("id")
        hits = picked if hits is None else hits.unionByName(picked)
    counts = hits.groupBy((F.col("id") < 1000).alias("low")).count().collect()
    by_half = {r["low"]: r["count"] for r in counts}
    assert abs(by_half[True] - by_half[False]) < 0.1 * 10000


def test_estimated_histogram_is_close(spark, sf_dir):
    reviews = spark.read.parquet(os.path.join(sf_dir, "reviews.parquet"))
    exact = {r["rating"]: r["num_reviews"] for r in reports.rating_histogram(reviews).collect()}
    est = {r["rating"]: r["est_reviews"]
           for r in estimate_rating_histogram(reviews, 0.2, seed=11).collect()}
    for rating, count in exact.items():
        if count > 100:
            assert rating in est
        if rating in est:
            assert abs(est[rating] - count) <= 12 * math.sqrt(count) + 10
            assert est[rating] % 5 == 0


def test_exact_sample_takes_the_decimal_fraction(spark):
    # 0.29 * 100 is 28.999999999999996 in binary; the sample must hold 29.
    assert sample_exact_fraction(spark.range(100), 0.29, seed=5).count() == 29


def test_exact_sample_of_shuffled_rows(spark):
    rows = spark.range(5000).selectExpr("cast(id as string) k").repartition("k")
    assert sample_exact_fraction(rows, 0.2, buckets=8, final_rows=50).distinct().count() == 1000


def test_estimate_is_scaled_by_the_exact_fraction(spark):
    reviews = spark.range(100_000).selectExpr("cast(id as string) user_id", "5 rating")
    assert abs(estimate_rating_histogram(reviews, 0.3).first().est_reviews - 100_000) < 2500
