"""Steps that relate reviews to books, or summarise reviews per book.

Review tables are the largest input and one popular book can hold a
large share of all reviews.  Steps that reduce reviews per book
aggregate first, so partial aggregation collapses the hot book inside
every map task before any shuffle.  Steps that keep every review row
must not send all of a hot book's reviews to one task:

* the plain inner join of catalog rows and reviews shuffles both raw
  sides, and adaptive execution splits a hot book's partition into
  several tasks (``skewJoin``);
* the title lookup joins reviews with a per-book aggregate, which
  adaptive execution splits only when that side is shuffled anew, so
  :func:`lookup_by_key` joins on a second key computed from the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import (
    exact_sum, format_fixed_3, mean_of, round_half_up_2, round_shortest_3,
    trim_ascii,
)
from shelfwise.operators.catalog import one_title_per_book
from shelfwise.schemas import UNKNOWN_TITLE
from shelfwise.sqltext import mean_sql, round2_sql, round3_sql, trim_sql


def join_books_reviews(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Inner equi-join on the exact, untrimmed book id text.

    One row per matching (book row, review row) pair: a book repeated k
    times and reviewed r times gives k*r rows.  NULL ids never match.
    """
    b = books.select("book_id", "title", "average_rating")
    r = reviews.select("book_id", "user_id", "review_id", "rating")
    return (b.join(r, "book_id", "inner")
            .select("book_id", "title", "average_rating",
                    "user_id", "review_id", "rating"))


JOIN_BOOKS_REVIEWS_SQL = """
SELECT b.book_id, b.title, b.average_rating, r.user_id, r.review_id, r.rating
FROM books b JOIN reviews r ON b.book_id = r.book_id
"""


def lookup_by_key(facts: DataFrame, lookup: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join facts with a table holding at most one row per key.

    The join has a second key, computed from the first.  An aggregated
    lookup table is then shuffled anew for the join, and adaptive execution
    can split the fact rows of a hot key over several tasks.
    """
    again = F.xxhash64(key).alias("_again")
    return facts.select("*", again).join(lookup.select("*", again), [key, "_again"], how).drop("_again")


def review_titles_with_default(books: DataFrame, reviews: DataFrame,
                               default: str = UNKNOWN_TITLE) -> DataFrame:
    """Every review with one catalog title, matched on the trimmed id.

    Reviews with a blank or NULL id are dropped; the others are kept
    once each (the catalog is first reduced to one row per id, so
    repeated catalog rows never multiply reviews).  Reviews of ids that
    the catalog lacks get ``default``; a blank catalog title stays blank.
    """
    titles = one_title_per_book(books).select("book_id", "title")
    r = (reviews.select("review_id", trim_ascii("book_id").alias("book_id"), "rating")
         .where(F.col("book_id") != F.lit("")))
    return (lookup_by_key(r, titles, "book_id")
            .select("review_id", "book_id", "rating",
                    F.coalesce("title", F.lit(default)).alias("title")))


REVIEW_TITLES_WITH_DEFAULT_SQL = f"""
WITH t AS (
  SELECT {trim_sql('book_id')} AS book_id,
         max({trim_sql("coalesce(title, '')")}) AS title
  FROM books WHERE {trim_sql('book_id')} <> '' GROUP BY 1),
r AS (SELECT review_id, {trim_sql('book_id')} AS book_id, rating FROM reviews)
SELECT r.review_id, r.book_id, r.rating, coalesce(t.title, 'UNKNOWN_TITLE') AS title
FROM r LEFT JOIN t ON r.book_id = t.book_id
WHERE r.book_id <> ''
"""


def books_with_min_reviews(reviews: DataFrame, min_reviews: int = 20) -> DataFrame:
    """``book_id, review_count`` for ids with at least ``min_reviews`` rows.

    The id is taken as is ('' is a key, NULL is ignored); every review
    row counts, repeats and NULL ratings included.
    """
    return (reviews.where(F.col("book_id").isNotNull())
            .groupBy("book_id").agg(F.count(F.lit(1)).alias("review_count"))
            .where(F.col("review_count") >= F.lit(min_reviews)))


BOOKS_WITH_MIN_REVIEWS_SQL = """
SELECT book_id, count(*) AS review_count FROM reviews
WHERE book_id IS NOT NULL GROUP BY book_id HAVING count(*) >= 20
"""


def mean_review_rating_by_book(reviews: DataFrame) -> DataFrame:
    """Mean rating per untrimmed book id in both report precisions.

    ``mean2`` is half-up two-decimal rounding on the binary value,
    ``mean3`` half-up three-decimal rounding on the shortest decimal
    form, ``mean3_text`` the latter with exactly three decimals.  NULL
    book ids form one group; the means are NULL without ratings.
    """
    sums = (reviews.groupBy("book_id")
            .agg(F.count("rating").alias("num_ratings"),
                 exact_sum("rating").alias("_sum")))
    m = mean_of("_sum", "num_ratings")
    return sums.select(
        "book_id", "num_ratings",
        round_half_up_2(m).alias("mean2"),
        round_shortest_3(m).alias("mean3"),
        format_fixed_3(m).alias("mean3_text"))


MEAN_REVIEW_RATING_BY_BOOK_SQL = f"""
SELECT book_id, count(rating) AS num_ratings,
       {round2_sql(mean_sql('rating'))} AS mean2,
       {round3_sql(mean_sql('rating'))} AS mean3,
       printf('%.3f', {round3_sql(mean_sql('rating'))}) AS mean3_text
FROM reviews GROUP BY book_id
"""
