"""Cross checks between reports that answer related questions.

The line-based and the typed reports treat dirty values differently on
purpose.  These checks run both on the same input and list where they
disagree, so the differences are visible rather than silent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import decade_of
from shelfwise.plans import line_reports as _line_sql
from shelfwise.plans import reports
from shelfwise.plans.line_reports import raw_reviews
from shelfwise.sources import lines as _load_sql
from shelfwise.sources.lines import load_reviews_lines


def histogram_difference(labels: DataFrame, integers: DataFrame) -> DataFrame:
    """Multiset difference both ways between two rating histograms.

    ``labels`` has text ratings, ``integers`` integer ones (compared as
    their decimal text, NULL staying NULL).  Rows only in the first are
    tagged ``label_only``, rows only in the second ``integer_only``.
    """
    a = labels.select(F.col("rating").cast("string").alias("rating"), "num_reviews")
    b = integers.select(F.col("rating").cast("string").alias("rating"), "num_reviews")
    return (a.exceptAll(b).select(F.lit("label_only").alias("side"), "rating", "num_reviews")
            .unionByName(b.exceptAll(a).select(F.lit("integer_only").alias("side"),
                                               "rating", "num_reviews")))


def histogram_cross_check(review_lines: DataFrame) -> DataFrame:
    """Rows where the label histogram and the integer histogram of the
    same review export disagree (empty when they agree)."""
    labels = reports.rating_label_counts(raw_reviews(review_lines, columns=["rating"]))
    integers = reports.rating_counts(load_reviews_lines(review_lines, ["user_id", "rating"]))
    return histogram_difference(labels, integers)


def join_cross_check(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Books whose review count differs between the outer-join statistics
    and the inner-join summary, or that only one of them lists.

    Padded ids, uncatalogued books, NULL ratings and repeated catalog ids
    all make the two disagree.  Only the counts are compared, so neither
    side needs titles, means or an ordering.
    """
    stats = reports.rated_reviews_by_book(reviews).select(
        "book_id", F.col("review_count").alias("stats_count"))
    joined = reports.reviewed_book_summary(books, reviews).select(
        "book_id", F.col("review_count").alias("join_count"))
    both = stats.join(joined, "book_id", "full_outer")
    return both.where(~F.col("stats_count").eqNullSafe(F.col("join_count"))).select(
        "book_id", "stats_count", "join_count")


def year_decade_rollup_check(books: DataFrame) -> DataFrame:
    """Per-decade book counts from the yearly report next to those of the
    decade report, with whether they agree."""
    years = reports.year_rating_sums(books)
    from_years = (years.select(decade_of(F.col("publication_year").cast("int")).alias("decade"),
                               "num_books")
                  .groupBy("decade").agg(F.sum("num_books").alias("from_years")))
    from_decades = reports.decade_summary(books).select(
        "decade", F.col("num_books").alias("from_decades"))
    both = from_years.join(from_decades, "decade", "full_outer")
    return (both.select("decade",
                        F.coalesce("from_years", F.lit(0)).cast("bigint").alias("from_years"),
                        F.coalesce("from_decades", F.lit(0)).cast("bigint").alias("from_decades"))
            .withColumn("equal", F.col("from_years") == F.col("from_decades"))
            .orderBy("decade"))


# DuckDB statements of the three checks.

HISTOGRAM_CROSS_CHECK_SQL = f"""
WITH a AS ({_line_sql.RATING_LABEL_HISTOGRAM_LINES_SQL}),
reviews AS ({_load_sql.LOAD_REVIEWS_CSV_SQL}),
b AS (SELECT CAST(rating AS VARCHAR) AS rating, count(user_id) AS num_reviews
      FROM reviews GROUP BY rating)
(SELECT 'label_only' AS side, * FROM (SELECT rating, num_reviews FROM a
                                      EXCEPT ALL SELECT rating, num_reviews FROM b))
UNION ALL
(SELECT 'integer_only', * FROM (SELECT rating, num_reviews FROM b
                                EXCEPT ALL SELECT rating, num_reviews FROM a))
"""

JOIN_CROSS_CHECK_SQL = f"""
WITH a AS (SELECT book_id, review_count FROM ({reports.BOOK_REVIEW_STATS_SQL})),
b AS (SELECT b.book_id, count(*) AS review_count
      FROM books b JOIN reviews r ON b.book_id = r.book_id GROUP BY b.book_id)
SELECT coalesce(a.book_id, b.book_id) AS book_id, a.review_count AS stats_count,
       b.review_count AS join_count
FROM a FULL OUTER JOIN b ON a.book_id = b.book_id
WHERE a.review_count IS DISTINCT FROM b.review_count
"""

YEAR_DECADE_ROLLUP_CHECK_SQL = f"""
WITH y AS (SELECT CAST(publication_year AS INTEGER) // 10 * 10 AS decade,
                  sum(num_books) AS n FROM ({reports.AVG_RATING_BY_YEAR_SQL}) GROUP BY 1),
d AS (SELECT decade, num_books AS n FROM ({reports.AVG_RATING_BY_DECADE_SQL}))
SELECT CAST(coalesce(y.decade, d.decade) AS INTEGER) AS decade,
       CAST(coalesce(y.n, 0) AS BIGINT) AS from_years,
       CAST(coalesce(d.n, 0) AS BIGINT) AS from_decades,
       coalesce(y.n, 0) = coalesce(d.n, 0) AS equal
FROM y FULL OUTER JOIN d ON y.decade = d.decade ORDER BY 1
"""
