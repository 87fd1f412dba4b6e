"""Every query as a function of a session and a folder of tables.

The folder holds the tables as Parquet files named after them:
``books.parquet``, ``reviews.parquet``, ``book_lines.parquet`` and
``review_lines.parquet``.  Each function reads what it needs and
returns the query's DataFrame without running it; Parquet scans prune
columns and push filters, so a query reads only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import (
    activity, catalog, fair_ratings, history, lookups, quality, rating_model, readers, sampling, similar, versions, words,
)
from shelfwise.plans import catalog_history, checks, exports, line_reports, reports
from shelfwise.schemas import BOOKS_SCHEMA, LINES_SCHEMA, REVIEWS_SCHEMA
from shelfwise.session import shared_dir
from shelfwise.sources import lines as line_sources


# Declared schemas of the stored tables: applied on read, never inferred.
_SCHEMAS = {"books": BOOKS_SCHEMA, "reviews": REVIEWS_SCHEMA,
            "book_lines": LINES_SCHEMA, "review_lines": LINES_SCHEMA}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of the folder, read with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _books(spark, folder):
    return table(spark, folder, "books")


def _reviews(spark, folder):
    return table(spark, folder, "reviews")


def _book_lines(spark, folder):
    return table(spark, folder, "book_lines")


def _review_lines(spark, folder):
    return table(spark, folder, "review_lines")


# Reports

def rating_label_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Review count per trimmed rating label (no numeric check), by label."""
    return reports.rating_label_histogram(_reviews(spark, folder))


def avg_rating_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean catalog rating (three decimals) and book count per trimmed four-digit year."""
    return reports.avg_rating_by_year(_books(spark, folder))


def book_review_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Title, rating count and mean rating per reviewed book id (unknown books too)."""
    return reports.book_review_stats(_books(spark, folder), _reviews(spark, folder))


def books_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 language codes with most books, with their two-decimal mean rating."""
    return reports.books_by_language(_books(spark, folder))


def popular_highly_rated_books(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most-rated books among those rated 4.5 or more with 1000+ ratings."""
    return reports.popular_highly_rated_books(_books(spark, folder))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Review count (reviews with a user) per integer rating, NULL first."""
    return reports.rating_histogram(_reviews(spark, folder))


def top_reviewed_books(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 best reviewed books among those with 20+ joined reviews."""
    return reports.top_reviewed_books(_books(spark, folder), _reviews(spark, folder))


def avg_rating_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Book count and two-decimal mean rating per decade of an untrimmed four-digit year."""
    return reports.avg_rating_by_decade(_books(spark, folder))


# Operators

def books_with_language(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose language code is neither NULL nor empty."""
    return catalog.books_with_language(_books(spark, folder))


def books_with_four_digit_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct year value with its strict and trimmed four-digit validity."""
    return catalog.books_with_four_digit_year(_books(spark, folder))


def books_above_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Books rated 4.5 or more with at least 1000 ratings, unordered."""
    return catalog.books_above_thresholds(_books(spark, folder))


def decade_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Book id, year and decade for rows with an untrimmed four-digit year."""
    return catalog.decade_of_year(_books(spark, folder))


def one_title_per_book(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trimmed book id with a deterministic title and the number of copies."""
    return catalog.one_title_per_book(_books(spark, folder))


def mean_review_rating_by_book(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per untrimmed book id in both report precisions."""
    return lookups.mean_review_rating_by_book(_reviews(spark, folder))


def join_books_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every (catalog row, review) pair with the same exact book id."""
    return lookups.join_books_reviews(_books(spark, folder), _reviews(spark, folder))


def review_titles_with_default(spark: SparkSession, folder: str) -> DataFrame:
    """Every review with one catalog title by trimmed id, or a default title."""
    return lookups.review_titles_with_default(_books(spark, folder), _reviews(spark, folder))


def books_with_min_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Book ids with at least 20 review rows."""
    return lookups.books_with_min_reviews(_reviews(spark, folder))


# Data quality and cross checks

def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, empty, blank and NaN counts for every column of both tables."""
    return quality.missing_value_profile(_books(spark, folder), _reviews(spark, folder))


def duplicate_book_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed catalog ids held by more than one row, with copy statistics."""
    return quality.duplicate_book_ids(_books(spark, folder))


def orphan_review_books(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed book ids that the catalog lacks, with their review counts."""
    return quality.orphan_review_books(_books(spark, folder), _reviews(spark, folder))


def histogram_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows where the label and integer rating histograms of the review export disagree."""
    return checks.histogram_cross_check(_review_lines(spark, folder))


def join_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    """Books whose review count differs between the outer- and inner-join reports."""
    return checks.join_cross_check(_books(spark, folder), _reviews(spark, folder))


def year_decade_rollup_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per-decade book counts from the yearly report next to the decade report's."""
    return checks.year_decade_rollup_check(_books(spark, folder))


def latest_review_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every review id."""
    return versions.latest_review_versions(_reviews(spark, folder))


def late_review_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews stored more than a week after a newer review, with how late."""
    return versions.late_review_arrivals(_reviews(spark, folder))


def review_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Unparsable review dates and updates before additions, per year added."""
    return versions.review_date_anomalies(_reviews(spark, folder))


def user_review_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews, rated reviews, mean rating and share of all reviews per user."""
    return activity.user_review_activity(_reviews(spark, folder))


# Samples

def sample_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly a fifth of the reviews, each row equally likely (seed 42)."""
    return sampling.sample_exact_fraction(_reviews(spark, folder), 0.2, seed=42)


def approx_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """The integer rating histogram estimated from a one-in-five Bernoulli sample."""
    return sampling.estimate_rating_histogram(_reviews(spark, folder), 0.2, seed=42)


# Export lines

def load_books_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog export lines loaded into the declared typed schema."""
    return line_sources.load_books_lines(_book_lines(spark, folder))


def load_reviews_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The review export lines loaded into the declared typed schema."""
    return line_sources.load_reviews_lines(_review_lines(spark, folder))


def split_book_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog data lines split into their first eight fields, with the field count."""
    return line_reports.split_book_lines(_book_lines(spark, folder))


def split_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Review data lines split into their first eleven fields, with the field count."""
    return line_reports.split_review_lines(_review_lines(spark, folder))


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Both exports without their header lines, wherever those occur."""
    return line_reports.drop_all_header_lines(_book_lines(spark, folder),
                                              _review_lines(spark, folder))


def filter_min_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Lines meeting each job's minimum number of fields, one row per threshold."""
    return line_reports.filter_min_fields(_book_lines(spark, folder),
                                          _review_lines(spark, folder))


def tag_book_and_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog titles and review ratings from the exports, keyed by trimmed book id."""
    return line_reports.tag_book_and_review_lines(_book_lines(spark, folder),
                                                  _review_lines(spark, folder))


def parse_catalog_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The rating field of every catalog data line, parsed as a finite number."""
    return line_reports.parse_catalog_ratings(_book_lines(spark, folder))


def rejected_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines the line-parsing reports drop, per file and reason."""
    return line_reports.rejected_line_counts(_book_lines(spark, folder),
                                             _review_lines(spark, folder))


# Readers, and reviews over time

def similar_books(spark: SparkSession, folder: str) -> DataFrame:
    """The ten books that share most fans with each book."""
    return similar.similar_books(_reviews(spark, folder))


def book_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unread books for every reader, by likeness to the books they liked."""
    return similar.book_recommendations(_reviews(spark, folder))


def rating_prediction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted ratings of the newest year's reviews, by a model of all earlier ones."""
    return rating_model.train_and_test(_reviews(spark, folder), shared_dir(spark, "rating-model"))


def author_readership(spark: SparkSession, folder: str) -> DataFrame:
    """Books, reviews, distinct readers and mean review rating per author."""
    return readers.author_readership(_books(spark, folder), _reviews(spark, folder))


def reader_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Readers still reviewing in later months, per month of their first review."""
    return readers.reader_retention(_reviews(spark, folder))


def reader_year_in_books(spark: SparkSession, folder: str) -> DataFrame:
    """Books read, favourite and rank of every reader in every year."""
    return readers.reader_year_in_books(_books(spark, folder), _reviews(spark, folder))


def series_read_through(spark: SparkSession, folder: str) -> DataFrame:
    """Readers of each series volume, and how many go on to the next."""
    return readers.series_read_through(_books(spark, folder), _reviews(spark, folder))


def praise_and_complaint_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of reviews with their lean to praise or complaint."""
    return words.praise_and_complaint_words(_reviews(spark, folder))


def reviews_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each review's rating as it stood at the end of every year."""
    return history.reviews_as_of(_reviews(spark, folder))


def rating_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly reviews per book, marking weeks with far more than usual."""
    return history.rating_bursts(_reviews(spark, folder))


def fair_book_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each book's rating as an average reader would give it."""
    return fair_ratings.fair_book_ratings(_reviews(spark, folder))


def catalog_entry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every book's catalog entry, merged from the export lines into a new stored history."""
    stored = shared_dir(spark, "catalog-history")
    catalog_history.merge_catalog_lines(_book_lines(spark, folder), stored)
    return catalog_history.read_catalog_history(spark, stored)


# Exports: written into a new folder under the shared checkpoint folder;
# the returned DataFrame reads the written files back.

def export_books_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the catalog as unquoted tab-separated lines and returns the written lines."""
    out = shared_dir(spark, "export-books-tsv")
    exports.export_books_tsv(_books(spark, folder), out)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


def export_books_csv_unquoted(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the catalog as unquoted comma-separated lines and returns the written lines."""
    out = shared_dir(spark, "export-books-csv")
    exports.export_books_csv_unquoted(_books(spark, folder), out)
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


def csv_round_trip_books(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the catalog as quoted CSV and returns it read back with the declared schema."""
    out = shared_dir(spark, "books-csv-round-trip")
    return exports.csv_round_trip_books(spark, _books(spark, folder), out)
