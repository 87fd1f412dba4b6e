"""The eight catalog and review reports.

Every report is a function of DataFrames with the declared columns and
returns a DataFrame; none reads or writes files, so the same report runs
on a CSV load, a Parquet table or a catalog table.

Two families exist, and they treat dirty values differently on purpose:

* the line-based reports (rating labels, yearly means, per-book stats)
  trim values, skip what does not parse and print three decimals;
* the typed reports (languages, popular books, integer histogram, top
  reviewed books, decades) keep values as loaded, count rows with a
  book id, average the finite values and round to two decimals, half up.

Means are exact: sums are kept in decimal and divided once at the end.
Aggregations are partial-then-final, so hot keys (one popular book holds
a large share of all reviews) are collapsed inside each map task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import (
    decade_of, exact_sum, finite_or_null, finite_sum, is_four_digit, is_present,
    mean_of, mean_of_finite, parse_decimal, round_half_up_2, round_shortest_3, trim_ascii,
)
from shelfwise.operators.catalog import one_title_per_book
from shelfwise.operators.topk import top_k
from shelfwise.schemas import UNKNOWN_TITLE
from shelfwise.sqltext import (
    finite_sql, four_digits_sql, mean_sql, round2_sql, round3_sql, trim_sql,
)


def _numeric(df: DataFrame, name: str, parse_text) -> Column:
    """A measure column: parsed when it arrives as text, else as stored."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, T.StringType):
        return parse_text(F.col(name))
    if isinstance(data_type, T.IntegralType):
        return F.col(name).cast("double")
    return finite_or_null(F.col(name).cast("double"))


# ---------------------------------------------------------------------------
# Rating label histogram


def rating_label_counts(reviews: DataFrame) -> DataFrame:
    """Unordered rating label histogram; also valid on a stream."""
    label = trim_ascii(F.col("rating").cast("string"))
    return (reviews.select(label.alias("rating"))
            .where(F.col("rating") != F.lit(""))
            .groupBy("rating").agg(F.count(F.lit(1)).alias("num_reviews")))


def rating_label_histogram(reviews: DataFrame) -> DataFrame:
    """Review count per rating label, the rating taken as trimmed text.

    There is no numeric check: '4', '4.0' and 'x' are separate labels.
    NULL and blank ratings are skipped; every other row counts, repeats
    and rows without a user or book included.  Ordered by label text.
    """
    return rating_label_counts(reviews).orderBy("rating")


RATING_LABEL_HISTOGRAM_SQL = """
SELECT CAST(rating AS VARCHAR) AS rating, count(*) AS num_reviews
FROM reviews WHERE rating IS NOT NULL GROUP BY 1 ORDER BY 1
"""


# ---------------------------------------------------------------------------
# Mean catalog rating per year


def year_rating_sums(books: DataFrame) -> DataFrame:
    """Per trimmed four-digit year: exact rating sum and book count.

    These partials merge by adding, so yearly means can be kept up to
    date from new files alone; also valid on a stream.
    """
    rating = _numeric(books, "average_rating", parse_decimal)
    rows = (books.select(trim_ascii("publication_year").alias("publication_year"),
                         rating.alias("rating"))
            .where(is_four_digit("publication_year") & F.col("rating").isNotNull()))
    return rows.groupBy("publication_year").agg(
        finite_sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("num_books"))


def year_means(sums: DataFrame) -> DataFrame:
    """Three-decimal yearly means from rating sums and counts, by year."""
    return (sums.select("publication_year",
                        round_shortest_3(mean_of_finite("rating_sum", "num_books")).alias("avg_rating"),
                        "num_books")
            .orderBy("publication_year"))


def avg_rating_by_year(books: DataFrame) -> DataFrame:
    """Unweighted mean catalog rating and book count per year.

    The year is trimmed and must then be exactly four ASCII digits.
    Rows whose rating is missing, unparsable or not finite are dropped
    from both the mean and the count.  Three decimals; ordered by year.
    """
    return year_means(year_rating_sums(books))


AVG_RATING_BY_YEAR_SQL = f"""
WITH k AS (
  SELECT {trim_sql('publication_year')} AS publication_year,
         {finite_sql('average_rating')} AS rating FROM books)
SELECT publication_year, {round3_sql(mean_sql('rating'))} AS avg_rating,
       count(*) AS num_books
FROM k WHERE {four_digits_sql('publication_year')} AND rating IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


# ---------------------------------------------------------------------------
# Per-book review statistics, keeping reviews of uncatalogued books


def rated_reviews_by_book(reviews: DataFrame) -> DataFrame:
    """Trimmed book id with rating count and exact rating sum; stream-safe.

    Blank ids and reviews without a usable rating are dropped.
    """
    rating = _numeric(reviews, "rating", parse_decimal)
    return (reviews.select(trim_ascii("book_id").alias("book_id"), rating.alias("rating"))
            .where((F.col("book_id") != F.lit("")) & F.col("rating").isNotNull())
            .groupBy("book_id")
            .agg(F.count(F.lit(1)).alias("review_count"),
                 finite_sum("rating").alias("rating_sum")))


def attach_titles(per_book: DataFrame, titles: DataFrame,
                  default_title: str = UNKNOWN_TITLE) -> DataFrame:
    """Finish per-book sums: catalog title (or the default) and the mean."""
    return (per_book.join(titles.select("book_id", "title"), "book_id", "left")
            .select("book_id",
                    F.coalesce("title", F.lit(default_title)).alias("title"),
                    "review_count",
                    round_shortest_3(mean_of_finite("rating_sum", "review_count"))
                    .alias("avg_review_rating")))


def book_review_stats(books: DataFrame, reviews: DataFrame,
                      default_title: str = UNKNOWN_TITLE) -> DataFrame:
    """Title, rating count and mean rating for every reviewed book id.

    Ids are trimmed; blank ids and reviews without a usable rating are
    dropped.  Reviews are reduced to one row per id first and the
    catalog to one title per id, so repeated catalog rows never multiply
    the count.  Ids missing from the catalog keep ``default_title``; a
    blank catalog title stays blank.  Three decimals; ordered by id.
    """
    return attach_titles(rated_reviews_by_book(reviews), one_title_per_book(books),
                         default_title).orderBy("book_id")


BOOK_REVIEW_STATS_SQL = f"""
WITH r AS (SELECT {trim_sql('book_id')} AS book_id, rating FROM reviews
           WHERE rating IS NOT NULL),
s AS (SELECT book_id, count(*) AS review_count, {mean_sql('rating')} AS m
      FROM r WHERE book_id <> '' GROUP BY book_id),
t AS (SELECT {trim_sql('book_id')} AS book_id,
             max({trim_sql("coalesce(title, '')")}) AS title
      FROM books WHERE {trim_sql('book_id')} <> '' GROUP BY 1)
SELECT s.book_id, coalesce(t.title, 'UNKNOWN_TITLE') AS title, s.review_count,
       {round3_sql('s.m')} AS avg_review_rating
FROM s LEFT JOIN t ON s.book_id = t.book_id ORDER BY 1
"""


# ---------------------------------------------------------------------------
# Books per language


def books_by_language(books: DataFrame, limit: int | None = 15) -> DataFrame:
    """Book count and two-decimal mean rating per language code.

    Codes are kept as found (untrimmed, case-sensitive); NULL and ''
    are skipped.  ``num_books`` counts rows with a book id; the mean
    covers finite ratings.  The ``limit`` codes with most books, ties by
    code.
    """
    rating = finite_or_null("average_rating")
    sums = (books.where(is_present("language_code"))
            .groupBy("language_code")
            .agg(F.count("book_id").alias("num_books"),
                 finite_sum(rating).alias("_sum"), F.count(rating).alias("_n")))
    result = sums.select("language_code", "num_books",
                         round_half_up_2(mean_of_finite("_sum", "_n")).alias("avg_rating"))
    return top_k(result, limit, F.desc("num_books"), F.asc("language_code"))


BOOKS_BY_LANGUAGE_SQL = f"""
SELECT language_code, count(book_id) AS num_books,
       {round2_sql(mean_sql(finite_sql('average_rating')))} AS avg_rating
FROM books WHERE language_code IS NOT NULL AND language_code <> ''
GROUP BY language_code ORDER BY num_books DESC, language_code LIMIT 15
"""


# ---------------------------------------------------------------------------
# Popular, highly rated books


def popular_highly_rated_books(books: DataFrame, min_rating: float = 4.5,
                               min_ratings_count: int = 1000,
                               limit: int | None = 20) -> DataFrame:
    """Books rated at least ``min_rating`` with at least
    ``min_ratings_count`` ratings; the ``limit`` with most ratings.

    Both bounds are inclusive and NULL or NaN fails them.  Repeated rows
    stay.  Ties go by id, title and rating ascending.
    """
    rating = finite_or_null("average_rating")
    kept = (books.where((rating >= F.lit(min_rating))
                        & (F.col("ratings_count") >= F.lit(min_ratings_count)))
            .select("book_id", "title", "average_rating", "ratings_count"))
    return top_k(kept, limit, F.desc("ratings_count"), F.asc("book_id"),
                 F.asc("title"), F.asc("average_rating"))


POPULAR_HIGHLY_RATED_BOOKS_SQL = f"""
SELECT book_id, title, average_rating, ratings_count FROM books
WHERE {finite_sql('average_rating')} >= 4.5 AND ratings_count >= 1000
ORDER BY ratings_count DESC, book_id ASC NULLS FIRST, title ASC NULLS FIRST,
         average_rating ASC NULLS FIRST
LIMIT 20
"""


# ---------------------------------------------------------------------------
# Integer rating histogram


def rating_counts(reviews: DataFrame) -> DataFrame:
    """Unordered integer rating histogram; also valid on a stream."""
    return reviews.groupBy("rating").agg(F.count("user_id").alias("num_reviews"))


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Review count per integer rating, NULL ratings as their own group.

    Only reviews with a user count (an empty user id is still a user),
    so a group can show 0.  Ordered by rating, NULL first.
    """
    return rating_counts(reviews).orderBy(F.asc_nulls_first("rating"))


RATING_HISTOGRAM_SQL = """
SELECT rating, count(user_id) AS num_reviews FROM reviews
GROUP BY rating ORDER BY rating NULLS FIRST
"""


# ---------------------------------------------------------------------------
# Top reviewed books


def review_sums_by_book(reviews: DataFrame) -> DataFrame:
    """Per exact book id: review rows, rated rows, exact rating sum; stream-safe."""
    return (reviews.where(F.col("book_id").isNotNull())
            .groupBy("book_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count("rating").alias("rated"),
                 exact_sum("rating").alias("rating_sum")))


def catalog_copies(books: DataFrame) -> DataFrame:
    """Per exact book id: greatest title and number of catalog rows."""
    return (books.where(F.col("book_id").isNotNull())
            .groupBy("book_id")
            .agg(F.max("title").alias("title"), F.count(F.lit(1)).alias("copies")))


def join_review_sums(sums: DataFrame, copies: DataFrame) -> DataFrame:
    """Inner join of review sums and catalog copies into the book summary."""
    return (sums.join(copies, "book_id", "inner")
            .select("book_id", "title",
                    (F.col("reviews") * F.col("copies")).alias("review_count"),
                    round_half_up_2(mean_of("rating_sum", "rated")).alias("avg_review_rating")))


def reviewed_book_summary(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Inner-join review summary per exact book id, before any cut-off.

    Equivalent to joining every catalog row with every review of the
    same id and aggregating the pairs, but computed without building
    the pairs: reviews are reduced to (rows, rated rows, rating sum) and
    the catalog to (greatest title, copies) per id, the two are joined,
    and a repeated catalog id multiplies the review count by its copies.
    The mean is unchanged by the copies.
    """
    return join_review_sums(review_sums_by_book(reviews), catalog_copies(books))


def best_reviewed(summary: DataFrame, min_reviews: int = 20,
                  limit: int | None = 25) -> DataFrame:
    """Cut a book summary to books with enough reviews, best first."""
    kept = summary.where(F.col("review_count") >= F.lit(min_reviews))
    return top_k(kept, limit, F.desc_nulls_last("avg_review_rating"),
                 F.desc("review_count"), F.asc("book_id"))


def top_reviewed_books(books: DataFrame, reviews: DataFrame, min_reviews: int = 20,
                       limit: int | None = 25) -> DataFrame:
    """Books with at least ``min_reviews`` joined reviews, best first.

    Ordered by the rounded mean descending (NULL last), then review
    count descending, then id; the first ``limit`` rows.
    """
    return best_reviewed(reviewed_book_summary(books, reviews), min_reviews, limit)


TOP_REVIEWED_BOOKS_SQL = f"""
SELECT b.book_id, max(b.title) AS title, count(*) AS review_count,
       {round2_sql(mean_sql('r.rating'))} AS avg_review_rating
FROM books b JOIN reviews r ON b.book_id = r.book_id
GROUP BY b.book_id HAVING count(*) >= 20
ORDER BY avg_review_rating DESC NULLS LAST, review_count DESC, b.book_id
LIMIT 25
"""


# ---------------------------------------------------------------------------
# Mean catalog rating per decade


def decade_summary(books: DataFrame) -> DataFrame:
    """Unordered per-decade book count and two-decimal mean rating."""
    year = F.col("publication_year").try_cast("int")
    rating = finite_or_null("average_rating")
    sums = (books.where(is_four_digit("publication_year"))
            .select(decade_of(year).alias("decade"), "book_id", rating.alias("rating"))
            .groupBy("decade")
            .agg(F.count("book_id").alias("num_books"),
                 finite_sum("rating").alias("_sum"), F.count("rating").alias("_n")))
    return sums.select("decade", "num_books",
                       round_half_up_2(mean_of_finite("_sum", "_n")).alias("avg_rating"))


def avg_rating_by_decade(books: DataFrame) -> DataFrame:
    """Book count and two-decimal mean rating per publication decade.

    The year must be exactly four ASCII digits as stored (no trimming).
    ``num_books`` counts rows with a book id, rows without a usable
    rating included; the mean covers finite ratings.  Ordered by decade.
    """
    return decade_summary(books).orderBy("decade")


AVG_RATING_BY_DECADE_SQL = f"""
WITH k AS (
  SELECT CAST(CAST(publication_year AS INTEGER) // 10 * 10 AS INTEGER) AS decade,
         book_id, {finite_sql('average_rating')} AS rating
  FROM books WHERE {four_digits_sql('publication_year')})
SELECT decade, count(book_id) AS num_books,
       {round2_sql(mean_sql('rating'))} AS avg_rating
FROM k GROUP BY decade ORDER BY decade
"""
