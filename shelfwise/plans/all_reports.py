"""All eight reports in one job over one load of the exports.

The export lines are parsed once: every line is read up to the last field
any report uses (the review text, which no report needs, is never
scanned), and those fields are written to a staging table under the
shared checkpoint folder with the flags the two report families filter
on.  The eight reports then read only the columns they need from that
table, so no report parses text again and a lost executor never forces
a re-parse.  The staging table is removed at the end of the run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans import reports
from shelfwise.plans.jobs import JOBS
from shelfwise.plans.line_reports import (
    BOOK_MIN_FIELDS_BY_YEAR, BOOK_MIN_FIELDS_FOR_TITLE, REVIEW_MIN_FIELDS,
)
from shelfwise.functions import format_fixed_3
from shelfwise.schemas import (
    BOOK_COLUMNS, BOOK_HEADER_PREFIX, BOOKS_SCHEMA, REVIEW_COLUMNS,
    REVIEW_HEADER_PREFIX, REVIEWS_SCHEMA,
)
from shelfwise.session import shared_dir
from shelfwise.sources.files import require_new_folder, write_delimited
from shelfwise.functions.fields import leading_fields, unquote
from shelfwise.sources.lines import typed_value, is_blank_line, read_export_lines

REPORT_NAMES = list(JOBS)


# Fields each export must provide to some report, and the field counts
# the line-based reports require.
BOOK_FIELDS = ["book_id", "title", "average_rating", "ratings_count",
               "publication_year", "language_code"]
REVIEW_FIELDS = ["user_id", "book_id", "rating"]


def _stage(lines: DataFrame, prefix: str, names, wanted, thresholds) -> DataFrame:
    positions = [names.index(w) + 1 for w in wanted]
    fields, has_at_least = leading_fields("line", max(positions + thresholds))
    return lines.select(
        "line_no",
        F.col("line").startswith(prefix).alias("is_header"),
        is_blank_line("line").alias("is_blank"),
        *[has_at_least(t).alias(f"has_{t}") for t in thresholds],
        *[unquote(fields[p - 1]).alias(w) for p, w in zip(positions, wanted)])


def _raw(staged: DataFrame, columns, min_fields: int) -> DataFrame:
    return (staged.where(~F.col("is_header") & F.col(f"has_{min_fields}"))
            .select(*columns))


def _typed(staged: DataFrame, schema, columns) -> DataFrame:
    return (staged.where((F.col("line_no") > 1) & ~F.col("is_blank"))
            .select(*[typed_value(F.col(c), schema[c].dataType).alias(c) for c in columns]))


def run_all_reports(spark: SparkSession, books_path: str, reviews_path: str,
                    output_root: str, parallel_jobs: int = 4) -> DataFrame:
    """Write the eight report folders under ``output_root``.

    Returns one row per report: its name, folder and number of lines.
    Fails before any work when one of the folders exists.  Up to
    ``parallel_jobs`` reports are written at the same time, so small
    reports share the cluster instead of waiting for each other.
    """
    outputs = {name: f"{output_root.rstrip('/')}/{name}" for name in REPORT_NAMES}
    for path in outputs.values():
        require_new_folder(spark, path)
    staging = shared_dir(spark, "all-reports-staging")
    book_stage, review_stage = f"{staging}/books", f"{staging}/reviews"
    try:
        _stage(read_export_lines(spark, books_path), BOOK_HEADER_PREFIX, BOOK_COLUMNS,
               BOOK_FIELDS, [BOOK_MIN_FIELDS_FOR_TITLE, BOOK_MIN_FIELDS_BY_YEAR]
               ).write.parquet(book_stage)
        _stage(read_export_lines(spark, reviews_path), REVIEW_HEADER_PREFIX, REVIEW_COLUMNS,
               REVIEW_FIELDS, [REVIEW_MIN_FIELDS]).write.parquet(review_stage)
        staged_books = spark.read.parquet(book_stage)
        staged_reviews = spark.read.parquet(review_stage)
        typed_books = _typed(staged_books, BOOKS_SCHEMA, BOOK_FIELDS)
        typed_reviews = _typed(staged_reviews, REVIEWS_SCHEMA, REVIEW_FIELDS)
        raw_reviews = _raw(staged_reviews, ["book_id", "rating"], REVIEW_MIN_FIELDS)
        results = {
            "rating_label_histogram": reports.rating_label_histogram(
                raw_reviews.select("rating")),
            "avg_rating_by_year": reports.avg_rating_by_year(
                _raw(staged_books, ["publication_year", "average_rating"],
                     BOOK_MIN_FIELDS_BY_YEAR)),
            "book_review_join": reports.book_review_stats(
                _raw(staged_books, ["book_id", "title"], BOOK_MIN_FIELDS_FOR_TITLE),
                raw_reviews),
            "books_by_language": reports.books_by_language(typed_books),
            "popular_highly_rated_books": reports.popular_highly_rated_books(typed_books),
            "rating_histogram": reports.rating_histogram(typed_reviews),
            "top_reviewed_books": reports.top_reviewed_books(typed_books, typed_reviews),
            "avg_rating_by_decade": reports.avg_rating_by_decade(typed_books),
        }
        three_decimals = {"avg_rating_by_year": "avg_rating",
                          "book_review_join": "avg_review_rating"}

        def write(name: str) -> None:
            df = results[name]
            if name in three_decimals:
                col = three_decimals[name]
                df = df.withColumn(col, format_fixed_3(col))
            write_delimited(df, outputs[name], JOBS[name].sep)
        with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
            list(pool.map(write, results))
    finally:
        _remove(spark, staging)
    summary = [(name, path, spark.read.option("lineSep", "\n").text(path).count()) for name, path in outputs.items()]
    return spark.createDataFrame(summary, "report string, path string, num_lines bigint")


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
