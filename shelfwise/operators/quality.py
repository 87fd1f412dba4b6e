"""Data-quality profiles of the catalog and the reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import is_blank, trim_ascii
from shelfwise.schemas import BOOK_COLUMNS, BOOKS_SCHEMA, REVIEW_COLUMNS, REVIEWS_SCHEMA
from shelfwise.sqltext import trim_sql


def _column_counts(df: DataFrame, table: str) -> DataFrame:
    """One aggregation pass over ``df`` giving one row per column.

    Four counters per column are kept in one aggregate, then unpivoted
    by one generator.  Most counters are plain SQL expressions; the
    blank test uses :func:`is_blank`, which does not scan long texts.
    """
    measures = [F.expr("count(1) AS num_rows")]
    rows = []
    for i, f in enumerate(df.schema.fields):
        c = f"`{f.name}`"
        is_text = isinstance(f.dataType, T.StringType)
        is_double = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        measures += [
            F.expr(f"count_if({c} IS NULL) AS n{i}"),
            F.expr((f"count_if({c} = '')" if is_text else "CAST(0 AS BIGINT)") + f" AS e{i}"),
            (F.count_if((F.col(f.name) != F.lit("")) & is_blank(f.name)) if is_text
             else F.lit(0).cast("bigint")).alias(f"b{i}"),
            F.expr((f"count_if(isnan({c}))" if is_double else "CAST(0 AS BIGINT)") + f" AS x{i}"),
        ]
        rows.append(f"struct('{table}' AS `table`, '{f.name}' AS `column`, num_rows, "
                    f"n{i} AS num_null, e{i} AS num_empty, b{i} AS num_blank, x{i} AS num_nan)")
    totals = df.agg(*measures)
    return totals.select(F.expr(f"inline(array({', '.join(rows)}))"))


def missing_value_profile(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Missing-value counts for every column of both tables.

    One row per (table, column): ``num_null`` (NULL), ``num_empty``
    (exactly ''), ``num_blank`` (non-empty but only spaces and control
    characters), ``num_nan`` (NaN in double columns).  Each table is
    scanned once; its counts are unpivoted afterwards.
    """
    return (_column_counts(books.select(*BOOK_COLUMNS), "books")
            .unionByName(_column_counts(reviews.select(*REVIEW_COLUMNS), "reviews")))


def _profile_sql(table: str, schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        c = f.name
        is_text = isinstance(f.dataType, T.StringType)
        is_double = isinstance(f.dataType, T.DoubleType)
        empty = f"count_if({c} = '')" if is_text else "0"
        blank = f"count_if({c} <> '' AND {trim_sql(c)} = '')" if is_text else "0"
        nan = f"count_if(NOT isfinite({c}) AND NOT isinf({c}))" if is_double else "0"
        parts.append(
            f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", count(*) AS num_rows, "
            f"count_if({c} IS NULL) AS num_null, {empty} AS num_empty, "
            f"{blank} AS num_blank, {nan} AS num_nan FROM {table}")
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_PROFILE_SQL = (_profile_sql("books", BOOKS_SCHEMA) + "\nUNION ALL\n"
                             + _profile_sql("reviews", REVIEWS_SCHEMA))


def duplicate_book_ids(books: DataFrame) -> DataFrame:
    """Trimmed catalog ids that occur in more than one row.

    ``copies`` counts the rows, ``distinct_rows`` the distinct full rows
    (NULLs equal, so exact repeats give 1) and ``distinct_titles`` the
    distinct non-NULL titles.  Exact repeats are merged first, so the
    only distinct count left runs over already de-duplicated rows.
    """
    keyed = (books.select(trim_ascii("book_id").alias("key"), *BOOK_COLUMNS)
             .where(F.col("key") != F.lit("")))
    exact = keyed.groupBy("key", *BOOK_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (exact.groupBy("key")
            .agg(F.sum("n").alias("copies"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("title").alias("distinct_titles"))
            .where(F.col("copies") >= F.lit(2))
            .select(F.col("key").alias("book_id"), "copies", "distinct_rows",
                    "distinct_titles"))


DUPLICATE_BOOK_IDS_SQL = f"""
WITH k AS (SELECT {trim_sql('book_id')} AS key, * FROM books),
d AS (SELECT key, book_id, title, authors, average_rating, ratings_count,
             publication_year, language_code, isbn, count(*) AS n
      FROM k WHERE key <> '' GROUP BY ALL)
SELECT key AS book_id, sum(n)::BIGINT AS copies, count(*) AS distinct_rows,
       count(DISTINCT title) AS distinct_titles
FROM d GROUP BY key HAVING sum(n) >= 2
"""


def orphan_review_books(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Trimmed review book ids that no catalog row has.

    ``num_reviews`` counts the review rows, ``num_rated`` those with a
    rating.  Reviews are aggregated per id before the anti join, so a
    hot book is reduced to one row inside each map task.
    """
    per_book = (reviews.select(trim_ascii("book_id").alias("book_id"), "rating")
                .where(F.col("book_id") != F.lit(""))
                .groupBy("book_id")
                .agg(F.count(F.lit(1)).alias("num_reviews"),
                     F.count("rating").alias("num_rated")))
    # One row per catalog id: repeated ids collapse inside each map task,
    # and the shuffle of the de-duplication also serves the anti join.
    catalog = books.select(trim_ascii("book_id").alias("book_id")).distinct()
    return per_book.join(catalog, "book_id", "left_anti")


ORPHAN_REVIEW_BOOKS_SQL = f"""
WITH r AS (SELECT {trim_sql('book_id')} AS book_id, rating FROM reviews)
SELECT book_id, count(*) AS num_reviews, count(rating) AS num_rated
FROM r WHERE book_id <> ''
  AND book_id NOT IN (SELECT {trim_sql('book_id')} FROM books WHERE book_id IS NOT NULL)
GROUP BY book_id
"""
