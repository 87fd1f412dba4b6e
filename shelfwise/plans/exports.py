"""Catalog exports: the original report file layouts and a quoted CSV
that survives commas, quotes and padding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schemas import BOOK_COLUMNS, BOOKS_SCHEMA
from shelfwise.sources.files import read_csv_typed, write_delimited, write_quoted_csv


def export_books_tsv(books: DataFrame, path: str) -> None:
    """Headerless, unquoted tab-separated catalog lines in a new folder.

    The eight columns are written in declared order; NULL is written as
    an empty field and doubles in round-trip form ('4.0', 'NaN').  Fails
    without writing when the folder exists.
    """
    write_delimited(books.select(*BOOK_COLUMNS), path, "\t")


def export_books_csv_unquoted(books: DataFrame, path: str) -> None:
    """Headerless comma-separated catalog lines without quoting.

    A comma inside a value is written as is, so such lines read back
    with extra fields: this is the layout of the original report files.
    """
    write_delimited(books.select(*BOOK_COLUMNS), path, ",")


def csv_round_trip_books(spark: SparkSession, books: DataFrame, path: str) -> DataFrame:
    """Write the catalog as quoted CSV into a new folder and read it back.

    The read-back rows equal the input as a multiset, except that empty
    strings come back as NULL.  Values may even hold line breaks: the
    files are read back record by record, each written file in its own
    task.
    """
    write_quoted_csv(books.select(*BOOK_COLUMNS), path)
    return read_csv_typed(spark, path, BOOKS_SCHEMA, header=False, multi_line=True)


# The round trip returns the catalog with empty text read back as NULL.
CSV_ROUND_TRIP_BOOKS_SQL = """
SELECT nullif(book_id, '') AS book_id, nullif(title, '') AS title,
       nullif(authors, '') AS authors, average_rating, ratings_count,
       nullif(publication_year, '') AS publication_year,
       nullif(language_code, '') AS language_code, nullif(isbn, '') AS isbn
FROM books
"""


def _double_text_sql(x: str) -> str:
    # Java's text of a double for the values a catalog holds: NaN and the
    # infinities spelled out, other values in shortest decimal form.
    return (f"CASE WHEN {x} IS NULL THEN '' "
            f"WHEN {x} = 'Infinity'::DOUBLE THEN 'Infinity' "
            f"WHEN {x} = '-Infinity'::DOUBLE THEN '-Infinity' "
            f"WHEN NOT isfinite({x}) THEN 'NaN' ELSE CAST({x} AS VARCHAR) END")


def _export_line_sql(sep: str) -> str:
    cols = [f"coalesce({c}, '')" if c not in ("average_rating", "ratings_count") else
            (_double_text_sql(c) if c == "average_rating"
             else f"coalesce(CAST({c} AS VARCHAR), '')")
            for c in BOOK_COLUMNS]
    return f"SELECT concat_ws('{sep}', {', '.join(cols)}) AS line FROM books"


# The lines the two unquoted exports write.
EXPORT_BOOKS_TSV_SQL = _export_line_sql("\t")
EXPORT_BOOKS_CSV_UNQUOTED_SQL = _export_line_sql(",")
