"""Catalog export files merged into a stored history of every book's entry.

The history is a table that only grows: each merge adds, for its new files,
the lines where a book's entry differs from the line before.  Versions are
numbered when the history is read, so files may arrive in any order, one by
one or together, and the result is the same.

Lines are compared in blocks of BLOCK_LINES lines of a file.  Only the first
and last entry of each block are compared with other blocks, so a book id
that fills much of an export never has its lines gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import trim_ascii
from shelfwise.schemas import BOOK_COLUMNS, BOOK_HEADER_PREFIX
from shelfwise.sources.lines import drop_header_lines, read_export_lines, split_lines
from shelfwise.sqltext import split_fields_sql, trim_sql
from shelfwise.streaming.result_tables import append_batch, next_batch, read_appended

BLOCK_LINES = 100_000
DETAILS = BOOK_COLUMNS[1:]
STORED = ("book_id string, source_file string, block long, line_no long, "
          f"entry struct<{', '.join(f'{c}: string' for c in DETAILS)}>")
BLOCK = ["book_id", "source_file", "block"]


def changed_entries(lines: DataFrame) -> DataFrame:
    """The lines of each block where a book's entry is its first there or differs from the one before.

    Header lines, lines with fewer than eight fields and those without a
    book id are left out; fields are trimmed and further ones ignored.
    """
    split = split_lines(drop_header_lines(lines, BOOK_HEADER_PREFIX), len(BOOK_COLUMNS))
    entries = (split.where(F.col("num_fields") >= len(BOOK_COLUMNS))
               .select(trim_ascii("f1").alias("book_id"), "source_file", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"), "line_no",
                       F.struct(*(trim_ascii(f"f{i}").alias(c) for i, c in enumerate(DETAILS, 2))).alias("entry"))
               .where("book_id <> ''"))
    before = F.lag("entry").over(Window.partitionBy(BLOCK).orderBy("line_no"))
    return entries.withColumn("before", before).where("not (entry <=> before)").drop("before")


def entry_versions(changes: DataFrame) -> DataFrame:
    """Numbered versions of every book from ``changed_entries`` of any number of files.

    The order is that of file names, then lines.  Each version names the
    line it begins with; ``is_current`` marks a book's last one.
    """
    by_place = Window.partitionBy("book_id").orderBy("source_file", "block")
    blocks = (changes.groupBy(BLOCK).agg(F.min_by("entry", "line_no").alias("first"), F.max_by("entry", "line_no").alias("last"),
                                         F.count("*").alias("entries"))
              .withColumn("repeated", F.col("first").eqNullSafe(F.lag("last").over(by_place)).cast("int"))
              .withColumn("until", F.sum(F.col("entries") - F.col("repeated")).over(by_place))
              .withColumn("versions", F.max("until").over(Window.partitionBy("book_id")))
              .select(*BLOCK, "repeated", "versions", (F.col("until") - F.col("entries")).alias("before")))
    place = F.row_number().over(Window.partitionBy(BLOCK).orderBy("line_no"))
    version = (F.col("before") + F.col("place")).cast("int")
    return (changes.withColumn("place", place).join(blocks, BLOCK).where("place > repeated")
            .select("book_id", version.alias("version"), "entry.*", "source_file", "line_no",
                    (version == F.col("versions")).alias("is_current")))


def merged_files(spark: SparkSession, history: str) -> list[str]:
    """Names of the files that a stored history holds entries of."""
    return [r.source_file for r in read_appended(spark, history, STORED).select("source_file").distinct().collect()]


def merge_catalog_lines(lines: DataFrame, history: str) -> None:
    """Add the lines of files that the stored history doesn't hold yet; a new history begins where there is none.

    A file's lines must come together.  Merges into one history must not
    overlap; of two that do, one is undone, and its files count as new again.
    """
    spark = lines.sparkSession
    new = lines.where(~F.col("source_file").isin(merged_files(spark, history)))
    append_batch(changed_entries(new), history, next_batch(spark, history))


def read_catalog_history(spark: SparkSession, history: str) -> DataFrame:
    """Every version of every book in a stored history."""
    return entry_versions(read_appended(spark, history, STORED))


def run_catalog_history(spark: SparkSession, books_path: str, history: str) -> None:
    """Merge all new files under a folder into the stored history; files merged before are not read again."""
    merge_catalog_lines(read_export_lines(spark, books_path, merged_files(spark, history)), history)


CATALOG_HISTORY_SQL = f"""
WITH s AS (SELECT source_file, line_no, list_transform({split_fields_sql('line')}, lambda v: {trim_sql('v')}) AS f
           FROM book_lines WHERE NOT starts_with(line, '{BOOK_HEADER_PREFIX}')),
e AS (SELECT *, lag(f[2:8]) OVER (PARTITION BY f[1] ORDER BY source_file, line_no) AS before FROM s WHERE len(f) >= 8 AND f[1] <> ''),
v AS (SELECT * FROM e WHERE before IS DISTINCT FROM f[2:8])
SELECT f[1] AS book_id, row_number() OVER w AS version, {', '.join(f'f[{i}] AS {c}' for i, c in enumerate(DETAILS, 2))},
       source_file, line_no, lead(line_no) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY f[1] ORDER BY source_file, line_no)
"""
