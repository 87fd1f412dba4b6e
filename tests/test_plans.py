"""Plan shape and invariants: pruned scans, top-k without a full sort, no
Python evaluation, results independent of partitioning, and agreement of
the report families on clean input."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import reports, tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")
NO_FILES = {"export_books_tsv", "export_books_csv_unquoted", "csv_round_trip_books",
            "sample_reviews"}
QUERY_NAMES = [n for n in dir(tables)
               if not n.startswith("_") and callable(getattr(tables, n))
               and n not in {"table", "shared_dir"} | NO_FILES
               and getattr(getattr(tables, n), "__module__", "") == tables.__name__]


def plan_text(spark, df):
    df.createOrReplaceTempView("plan_probe")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_probe").first()[0]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_no_python_evaluation(spark, sf_dir, name):
    text = plan_text(spark, getattr(tables, name)(spark, sf_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_scans_read_only_used_columns(spark, sf_dir):
    text = plan_text(spark, tables.top_reviewed_books(spark, sf_dir))
    assert "ReadSchema: struct<book_id:string,rating:int>" in text
    assert "ReadSchema: struct<book_id:string,title:string>" in text
    text = plan_text(spark, tables.rating_histogram(spark, sf_dir))
    assert "ReadSchema: struct<user_id:string,rating:int>" in text
    text = plan_text(spark, tables.books_by_language(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(language_code), Not(EqualTo(language_code,))]" in text


@pytest.mark.parametrize("name", ["top_reviewed_books", "books_by_language",
                                  "popular_highly_rated_books"])
def test_top_k_is_planned_without_a_full_sort(spark, sf_dir, name):
    assert "TakeOrderedAndProject" in plan_text(spark, getattr(tables, name)(spark, sf_dir))


def test_join_summary_does_not_build_pairs(spark, sf_dir):
    text = plan_text(spark, tables.top_reviewed_books(spark, sf_dir))
    join_pos = text.index("Join")
    assert text.count("HashAggregate") >= 2 and "HashAggregate" in text[join_pos:]


@pytest.mark.parametrize("name", ["book_review_stats", "avg_rating_by_decade",
                                  "top_reviewed_books", "rejected_line_counts",
                                  "duplicate_book_ids"])
def test_results_do_not_depend_on_partitioning(spark, sf_dir, name):
    query = getattr(tables, name)
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            results.append([tuple(r) for r in query(spark, sf_dir).collect()])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    key = repr
    assert sorted(results[0], key=key) == sorted(results[1], key=key)


def test_label_and_integer_histograms_agree_on_clean_reviews(spark, sf_dir):
    reviews = spark.read.parquet(os.path.join(sf_dir, "reviews.parquet"))
    clean = reviews.where(F.col("user_id").isNotNull() & F.col("rating").isNotNull())
    labels = [tuple(r) for r in reports.rating_label_histogram(clean).collect()]
    ints = [(str(r.rating), r.num_reviews) for r in reports.rating_histogram(clean).collect()]
    assert sorted(labels) == sorted(ints)


def test_yearly_counts_roll_up_to_decades_on_clean_books(spark, sf_dir):
    books = spark.read.parquet(os.path.join(sf_dir, "books.parquet"))
    clean = books.where(F.col("book_id").isNotNull()
                        & F.col("publication_year").rlike(r"\A[0-9]{4}\z")
                        & ~F.isnan("average_rating") & F.col("average_rating").isNotNull())
    years = reports.avg_rating_by_year(clean).collect()
    rolled = {}
    for r in years:
        decade = int(r.publication_year) // 10 * 10
        rolled[decade] = rolled.get(decade, 0) + r.num_books
    decades = {r.decade: r.num_books for r in reports.avg_rating_by_decade(clean).collect()}
    assert rolled == decades


def test_join_reports_agree_on_clean_tables(spark, sf_dir):
    books = spark.read.parquet(os.path.join(sf_dir, "books.parquet")).dropDuplicates(["book_id"])
    reviews = spark.read.parquet(os.path.join(sf_dir, "reviews.parquet"))
    clean_books = books.where(F.col("book_id").rlike(r"\A[0-9]+\z"))
    clean_reviews = reviews.where(F.col("book_id").rlike(r"\A[0-9]+\z")
                                  & F.col("rating").isNotNull())
    stats = {r.book_id: r.review_count for r in
             reports.book_review_stats(clean_books, clean_reviews).collect()
             if r.title != "UNKNOWN_TITLE"}
    joined = {r.book_id: r.review_count for r in
              reports.top_reviewed_books(clean_books, clean_reviews, 1, None).collect()}
    assert stats == joined
