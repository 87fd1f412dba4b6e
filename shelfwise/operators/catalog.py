"""Catalog-only steps: validity rules, thresholds and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import (
    decade_of, finite_or_null, is_four_digit, is_present, trim_ascii,
)
from shelfwise.schemas import BOOK_COLUMNS
from shelfwise.sqltext import finite_sql, four_digits_sql, trim_sql


def one_title_per_book(books: DataFrame) -> DataFrame:
    """One row per trimmed book id: ``book_id, title, copies``.

    The catalog does not enforce unique ids.  The title is the greatest
    trimmed title in text order, a NULL title reading as empty, so the
    pick is deterministic; ``copies`` counts the rows with the id.
    Blank or NULL ids are dropped.
    """
    keyed = books.select(trim_ascii("book_id").alias("book_id"),
                         trim_ascii(F.coalesce("title", F.lit(""))).alias("title"))
    return (keyed.where(F.col("book_id") != F.lit(""))
            .groupBy("book_id")
            .agg(F.max("title").alias("title"),
                 F.count(F.lit(1)).alias("copies")))


ONE_TITLE_PER_BOOK_SQL = f"""
SELECT {trim_sql('book_id')} AS book_id,
       max({trim_sql("coalesce(title, '')")}) AS title,
       count(*) AS copies
FROM books
WHERE {trim_sql('book_id')} <> ''
GROUP BY 1
"""


def books_with_language(books: DataFrame) -> DataFrame:
    """Catalog rows whose language code is neither NULL nor '' (untrimmed)."""
    return books.where(is_present("language_code")).select(*BOOK_COLUMNS)


BOOKS_WITH_LANGUAGE_SQL = """
SELECT * FROM books WHERE language_code IS NOT NULL AND language_code <> ''
"""


def books_above_thresholds(books: DataFrame, min_rating: float = 4.5,
                           min_count: int = 1000) -> DataFrame:
    """Rows with ``average_rating >= min_rating`` and
    ``ratings_count >= min_count``; NULL or NaN fails either bound."""
    rating = finite_or_null("average_rating")
    return (books.where((rating >= F.lit(min_rating))
                        & (F.col("ratings_count") >= F.lit(min_count)))
            .select("book_id", "title", "average_rating", "ratings_count"))


BOOKS_ABOVE_THRESHOLDS_SQL = f"""
SELECT book_id, title, average_rating, ratings_count FROM books
WHERE {finite_sql('average_rating')} >= 4.5 AND ratings_count >= 1000
"""


def books_with_four_digit_year(books: DataFrame) -> DataFrame:
    """Each distinct year value with the two validity rules of the reports.

    ``strict``: the untrimmed value is four ASCII digits.  ``trimmed``:
    the value trimmed of U+0000..U+0020 is.  ``year`` is the trimmed
    value as an int when ``trimmed`` holds.  No plausibility check.
    The rules are evaluated once per distinct value, after grouping.
    """
    counts = books.groupBy("publication_year").agg(F.count(F.lit(1)).alias("num_rows"))
    trimmed = trim_ascii("publication_year")
    ok = is_four_digit(trimmed)
    return counts.select(
        "publication_year", "num_rows",
        is_four_digit("publication_year").alias("strict"),
        ok.alias("trimmed"),
        F.when(ok, trimmed.try_cast("int")).alias("year"))


BOOKS_WITH_FOUR_DIGIT_YEAR_SQL = f"""
SELECT publication_year, count(*) AS num_rows,
       {four_digits_sql('publication_year')} AS strict,
       {four_digits_sql(trim_sql('publication_year'))} AS trimmed,
       CASE WHEN {four_digits_sql(trim_sql('publication_year'))}
            THEN CAST({trim_sql('publication_year')} AS INTEGER) END AS year
FROM books GROUP BY publication_year
"""


def decade_of_year(books: DataFrame) -> DataFrame:
    """``book_id, year, decade`` for rows with an untrimmed four-digit year."""
    year = F.col("publication_year").try_cast("int")
    return (books.where(is_four_digit("publication_year"))
            .select("book_id", year.alias("year"), decade_of(year).alias("decade")))


DECADE_OF_YEAR_SQL = f"""
SELECT book_id, CAST(publication_year AS INTEGER) AS year,
       CAST(CAST(publication_year AS INTEGER) // 10 * 10 AS INTEGER) AS decade
FROM books WHERE {four_digits_sql('publication_year')}
"""

