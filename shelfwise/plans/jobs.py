"""End-to-end batch jobs: export files in, a result folder out.

Run one job with::

    spark-submit shelfwise/plans/jobs.py JOB INPUT... OUTPUT
    python -m shelfwise.plans.jobs JOB INPUT... OUTPUT

Every job reads all files under its input folders, refuses to run when
the output folder exists (exit status 1; ``catalog_history`` adds to it) and prints a usage message with
exit status 2 unless it gets exactly its input and output paths.

Three jobs follow the line-parsing rules (header lines dropped wherever
they occur, fields trimmed, unparsable lines skipped) and write
tab-separated text in key order, means with three decimals.  Five load
the exports with the declared schemas (each file's first line skipped,
bad values NULL) and write comma-separated text in result order, NULL
as an empty field.  Output is unquoted, the layout of the original
report files.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import format_fixed_3
from shelfwise.plans import reports
from shelfwise.plans.line_reports import (
    avg_rating_by_year_lines, book_review_stats_lines, rating_label_histogram_lines,
)
from shelfwise.schemas import BOOKS_SCHEMA, REVIEWS_SCHEMA
from shelfwise.sources.files import read_delimited, require_new_folder, write_delimited
from shelfwise.sources.lines import read_data_lines, read_export_text, typed_rows


# ---------------------------------------------------------------------------
# Results of each job, from export folders


def rating_label_histogram_result(spark: SparkSession, reviews_path: str) -> DataFrame:
    # Header lines are found by their text, so no line numbers are needed.
    return rating_label_histogram_lines(read_export_text(spark, reviews_path))


def avg_rating_by_year_result(spark: SparkSession, books_path: str) -> DataFrame:
    lines = read_export_text(spark, books_path)
    result = avg_rating_by_year_lines(lines)
    return result.select("publication_year", format_fixed_3("avg_rating").alias("avg_rating"),
                         "num_books")


def book_review_join_result(spark: SparkSession, books_path: str,
                            reviews_path: str) -> DataFrame:
    books = read_export_text(spark, books_path)
    reviews = read_export_text(spark, reviews_path)
    result = book_review_stats_lines(books, reviews)
    return result.select("book_id", "title", "review_count",
                         format_fixed_3("avg_review_rating").alias("avg_review_rating"))


# The typed jobs load only the columns their report uses, so each line is
# read only up to the last of them.

def books_by_language_result(spark: SparkSession, books_path: str) -> DataFrame:
    books = typed_rows(read_data_lines(spark, books_path), BOOKS_SCHEMA,
                       ["book_id", "average_rating", "language_code"])
    return reports.books_by_language(books)


def popular_highly_rated_books_result(spark: SparkSession, books_path: str) -> DataFrame:
    books = typed_rows(read_data_lines(spark, books_path), BOOKS_SCHEMA,
                       ["book_id", "title", "average_rating", "ratings_count"])
    return reports.popular_highly_rated_books(books)


def rating_histogram_result(spark: SparkSession, reviews_path: str) -> DataFrame:
    reviews = typed_rows(read_data_lines(spark, reviews_path), REVIEWS_SCHEMA, ["user_id", "rating"])
    return reports.rating_histogram(reviews)


def top_reviewed_books_result(spark: SparkSession, books_path: str,
                              reviews_path: str) -> DataFrame:
    books = typed_rows(read_data_lines(spark, books_path), BOOKS_SCHEMA, ["book_id", "title"])
    reviews = typed_rows(read_data_lines(spark, reviews_path), REVIEWS_SCHEMA, ["book_id", "rating"])
    return reports.top_reviewed_books(books, reviews)


def avg_rating_by_decade_result(spark: SparkSession, books_path: str) -> DataFrame:
    books = typed_rows(read_data_lines(spark, books_path), BOOKS_SCHEMA,
                       ["book_id", "average_rating", "publication_year"])
    return reports.avg_rating_by_decade(books)


# ---------------------------------------------------------------------------
# Job table


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


@dataclass(frozen=True)
class Job:
    """One batch job: how to compute it and how its output is laid out."""
    name: str
    inputs: tuple
    compute: Callable[..., DataFrame]
    sep: str
    schema: str
    text_column: str | None
    order: tuple  # "column direction" pairs, direction a pyspark.sql.functions sort name
    empty_text_is_null: bool = True

    def run(self, spark: SparkSession, *paths: str) -> None:
        """Compute from the input folders and write the output folder."""
        *inputs, output = paths
        require_new_folder(spark, output)
        write_delimited(self.compute(spark, *inputs), output, self.sep)

    def read_output(self, spark: SparkSession, output: str) -> DataFrame:
        """Read a written output folder back as typed rows, in result order."""
        df = read_delimited(spark, output, _schema(self.schema), self.sep, self.text_column,
                            self.empty_text_is_null)
        order = [getattr(F, way)(name) for name, way in (o.split() for o in self.order)]
        return df.orderBy(*order)


JOBS = {
    "rating_label_histogram": Job(
        "rating_label_histogram", ("reviews",), rating_label_histogram_result, "\t",
        "rating string, num_reviews bigint", "rating", ("rating asc",)),
    "avg_rating_by_year": Job(
        "avg_rating_by_year", ("books",), avg_rating_by_year_result, "\t",
        "publication_year string, avg_rating double, num_books bigint", None,
        ("publication_year asc",)),
    "book_review_join": Job(
        "book_review_join", ("books", "reviews"), book_review_join_result, "\t",
        "book_id string, title string, review_count bigint, avg_review_rating double",
        "title", ("book_id asc",), empty_text_is_null=False),
    "books_by_language": Job(
        "books_by_language", ("books",), books_by_language_result, ",",
        "language_code string, num_books bigint, avg_rating double", "language_code",
        ("num_books desc", "language_code asc")),
    "popular_highly_rated_books": Job(
        "popular_highly_rated_books", ("books",), popular_highly_rated_books_result, ",",
        "book_id string, title string, average_rating double, ratings_count bigint",
        "title", ("ratings_count desc", "book_id asc", "title asc", "average_rating asc")),
    "rating_histogram": Job(
        "rating_histogram", ("reviews",), rating_histogram_result, ",",
        "rating int, num_reviews bigint", None, ("rating asc_nulls_first",)),
    "top_reviewed_books": Job(
        "top_reviewed_books", ("books", "reviews"), top_reviewed_books_result, ",",
        "book_id string, title string, review_count bigint, avg_review_rating double",
        "title", ("avg_review_rating desc_nulls_last", "review_count desc", "book_id asc")),
    "avg_rating_by_decade": Job(
        "avg_rating_by_decade", ("books",), avg_rating_by_decade_result, ",",
        "decade int, num_books bigint, avg_rating double", None, ("decade asc",)),
}


def usage() -> str:
    lines = ["usage: jobs.py JOB INPUT... OUTPUT", "jobs:"]
    for job in JOBS.values():
        ins = " ".join(f"<{i}_folder>" for i in job.inputs)
        lines.append(f"  {job.name} {ins} <output_folder>")
    lines.append("  all <books_folder> <reviews_folder> <output_root>"
                 "   (the eight reports from one parse)")
    lines.append("  clean_reviews <reviews_folder> <output_folder>"
                 "   (clean reviews and a quarantine of bad lines, as tables)")
    lines.append("  catalog_history <books_folder> <history_folder>"
                 "   (new files merged into a stored history of all entries)")
    return "\n".join(lines)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Command-line entry point; returns the process exit status."""
    args = list(sys.argv[1:] if argv is None else argv)
    wanted = {name: len(job.inputs) + 2 for name, job in JOBS.items()}
    wanted |= {"all": 4, "clean_reviews": 3, "catalog_history": 3}
    if not args or args[0] not in wanted or len(args) != wanted[args[0]]:
        print(usage(), file=sys.stderr)
        return 2
    if spark is None:
        from shelfwise.session import build_session
        spark = build_session(app_name=f"shelfwise-{args[0]}")
    try:
        if args[0] == "all":
            from shelfwise.plans.all_reports import run_all_reports
            run_all_reports(spark, *args[1:]).show(truncate=False)
        elif args[0] == "clean_reviews":
            from shelfwise.plans.clean_reviews import run_clean_reviews
            run_clean_reviews(spark, *args[1:])
        elif args[0] == "catalog_history":
            from shelfwise.plans.catalog_history import run_catalog_history
            run_catalog_history(spark, *args[1:])
        else:
            JOBS[args[0]].run(spark, *args[1:])
    except FileExistsError as err:
        print(err, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
