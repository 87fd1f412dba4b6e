"""Streaming and incremental report jobs.

Each ``start_*`` function starts a Structured Streaming query and
returns it; the caller waits for it (``awaitTermination``) or stops it.
The default trigger processes everything available and then stops, the
pattern for scheduled incremental runs; pass ``{"processingTime": ...}``
to keep a job running.  Progress lives in ``checkpoint``: restarting a
job with the same checkpoint resumes after the last completed batch, and
file sources pick up each new file exactly once.

Aggregations keep their running sums in Spark's state store, one entry
per key, so the work of a batch is proportional to the new data.
Results are published to the tables described in
:mod:`shelfwise.streaming.result_tables`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.catalog import one_title_per_book
from shelfwise.operators.trending import weekly_places, weekly_review_counts
from shelfwise.plans import reports
from shelfwise.functions import merged_sums
from shelfwise.plans.line_reports import BOOK_MIN_FIELDS_BY_YEAR, raw_books, raw_reviews
from shelfwise.schemas import REVIEWS_SCHEMA, UNKNOWN_TITLE
from shelfwise.sources.lines import load_reviews_lines, number_lines
from shelfwise.streaming.result_tables import (
    VersionPublisher, append_batch, latest_version_path, read_latest, write_version,
)

AVAILABLE_NOW = {"availableNow": True}
# Files may carry any date; by default Spark skips those a week older than the newest.
ANY_AGE = {"maxFileAge": "36500d"}


def review_stream(spark: SparkSession, folder: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed reviews arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(REVIEWS_SCHEMA).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def export_file_stream(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of export text files arriving in ``folder``.

    Columns: ``source_file``, ``block_start`` (start of the file split
    the line was read from) and ``line``.  A file is never divided
    between batches.
    """
    reader = spark.readStream.option("lineSep", "\n").options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"))


def _start(df: DataFrame, mode: str, handler, checkpoint: str, trigger) -> StreamingQuery:
    return (df.writeStream.outputMode(mode).foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def _catalog_snapshot(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write a fixed catalog summary once and read it back in every batch."""
    if latest_version_path(spark, folder) is None:
        write_version(df, folder, 0)
    return spark.read.parquet(latest_version_path(spark, folder))


# ---------------------------------------------------------------------------
# Histograms


def start_rating_histogram(reviews: DataFrame, result_table: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep the integer rating histogram of a review stream current."""
    publisher = VersionPublisher(reviews.sparkSession, result_table)
    return _start(reports.rating_counts(reviews), "complete", publisher.publish, checkpoint,
                  trigger)


def start_rating_label_histogram(lines: DataFrame, result_table: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Keep the rating label histogram of review export files current."""
    counts = reports.rating_label_counts(raw_reviews(lines.select("line"), columns=["rating"]))
    publisher = VersionPublisher(lines.sparkSession, result_table)
    return _start(counts, "complete", publisher.publish, checkpoint, trigger)


# ---------------------------------------------------------------------------
# Per-book statistics


def start_book_review_stats(reviews: DataFrame, books: DataFrame, result_table: str,
                            checkpoint: str, default_title: str = UNKNOWN_TITLE,
                            trigger: dict | None = None) -> StreamingQuery:
    """Upsert per-book review statistics as reviews stream in.

    Only the books a batch touched are recomputed; their rows replace
    the old ones in a new version of the result table.  Catalog titles
    are reduced to one per id once, at the first start.
    """
    spark = reviews.sparkSession
    titles = _catalog_snapshot(spark, one_title_per_book(books), f"{result_table}/_catalog")
    publisher = VersionPublisher(spark, result_table)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The changed books are used twice below; keeping them avoids
        # running the batch's aggregation a second time.
        batch = batch.persist()
        try:
            changed = reports.attach_titles(batch, titles, default_title)
            previous = read_latest(spark, result_table, before=batch_id)
            if previous is None:
                merged = changed
            else:
                merged = (previous.join(changed.select("book_id"), "book_id", "left_anti")
                          .unionByName(changed))
            publisher.publish(merged, batch_id)
        finally:
            batch.unpersist()
    return _start(reports.rated_reviews_by_book(reviews), "update", upsert, checkpoint, trigger)


def start_top_reviewed_books(reviews: DataFrame, books: DataFrame, result_table: str,
                             checkpoint: str, min_reviews: int = 20, limit: int = 25,
                             trigger: dict | None = None) -> StreamingQuery:
    """Replace the top reviewed books after every batch of reviews."""
    spark = reviews.sparkSession
    copies = _catalog_snapshot(spark, reports.catalog_copies(books), f"{result_table}/_catalog")
    publisher = VersionPublisher(spark, result_table)

    def publish(batch: DataFrame, batch_id: int) -> None:
        summary = reports.join_review_sums(batch, copies)
        publisher.publish(reports.best_reviewed(summary, min_reviews, limit), batch_id)
    return _start(reports.review_sums_by_book(reviews), "complete", publish, checkpoint, trigger)


def start_weekly_trending_books(reviews: DataFrame, result_table: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Keep the most reviewed books of every week current, however late reviews arrive.

    Counts per week and book stay in the state store.  They only grow, so a
    book can enter a week's places only in a batch that adds to its count:
    each batch ranks its changed books against the places held so far, and
    the result table never holds more than those places.
    """
    spark = reviews.sparkSession
    publisher = VersionPublisher(spark, result_table)

    def publish(changed: DataFrame, batch_id: int) -> None:
        previous = read_latest(spark, result_table, before=batch_id)
        if previous is not None:
            # A changed book's new count is at least its old one.
            changed = (changed.unionByName(previous.drop("position"))
                       .groupBy("week_start", "book_id").agg(F.max("num_reviews").alias("num_reviews")))
        publisher.publish(weekly_places(changed), batch_id)
    return _start(weekly_review_counts(reviews), "update", publish, checkpoint, trigger)


# ---------------------------------------------------------------------------
# Loads and incremental folds of export files


def start_load_reviews(lines: DataFrame, table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append typed reviews from export files as they land.

    ``lines`` comes from :func:`export_file_stream`.  Each batch numbers
    the lines of its files, skips each file's header line and blank
    lines, and appends the typed rows as one slice of ``table``.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        # Line numbering reads the batch twice (split counts, then rows);
        # keeping the numbered rows makes both reads see the same row ids.
        rows = batch.select("source_file", "block_start",
                            F.monotonically_increasing_id().alias("row_id"), "line").persist()
        try:
            append_batch(load_reviews_lines(number_lines(rows)), table, batch_id)
        finally:
            rows.unpersist()
    return _start(lines, "append", load, checkpoint, trigger)


def year_partials(lines: DataFrame) -> DataFrame:
    """Per-year rating sums and counts of catalog export lines."""
    return reports.year_rating_sums(
        raw_books(lines, BOOK_MIN_FIELDS_BY_YEAR, ["publication_year", "average_rating"]))


def start_yearly_partials(lines: DataFrame, table: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Fold new catalog export files into stored per-year sums and counts.

    Each batch merges its files' partials into the previous version of
    ``table`` by adding sums and counts per year, so the order and
    grouping of files into runs does not change the result.
    """
    spark = lines.sparkSession
    publisher = VersionPublisher(spark, table)

    def fold(batch: DataFrame, batch_id: int) -> None:
        partials = year_partials(batch.select("line"))
        previous = read_latest(spark, table, before=batch_id)
        if previous is not None:
            partials = (previous.unionByName(partials).groupBy("publication_year")
                        .agg(merged_sums("rating_sum").alias("rating_sum"),
                             F.sum("num_books").alias("num_books")))
        publisher.publish(partials, batch_id)
    return _start(lines, "append", fold, checkpoint, trigger)


def yearly_means(partials: DataFrame) -> DataFrame:
    """Yearly mean ratings from the stored per-year partials."""
    return reports.year_means(partials)
