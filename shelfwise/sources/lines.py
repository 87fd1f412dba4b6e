"""Raw export lines: reading, header removal, field splitting, typed loads.

An export is a set of CSV text files, one record per line.  The line
form used throughout is a DataFrame ``(source_file, line_no, line)``
with line numbers counted from 1 within each file; the stored
``book_lines`` and ``review_lines`` tables have this shape, and
:func:`read_export_lines` produces it from a folder of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.fields import field, leading_fields, raw_fields, unquote
from shelfwise.functions.numbers import (
    parse_exact_double, parse_exact_int, parse_exact_long,
)
from shelfwise.functions.text import is_blank
from shelfwise.schemas import BOOKS_SCHEMA, REVIEWS_SCHEMA

# Most file splits whose line offsets are shipped to every executor in a
# broadcast join.  An entry is five 64-bit numbers (file hash, split
# start, first row, line count, lines before), so the broadcast stays
# near 40 MB at this bound.  Beyond it the offsets are joined by a
# shuffle, which adaptive execution may still turn into a broadcast.
MAX_BROADCAST_SPLITS = 500_000


def _text_scan(spark: SparkSession, path) -> DataFrame:
    # Only a line feed ends a line: a carriage return stays in the text
    # (and is dropped later by the field splitter when it ends the line).
    return (spark.read.option("lineSep", "\n")
            .option("recursiveFileLookup", "true")
            .text(path))


def read_export_text(spark: SparkSession, path) -> DataFrame:
    """Lines of every file under ``path`` as ``(source_file, line)``.

    One pass over the files; use it for jobs that find header lines by
    their text and need no line numbers.
    """
    return _text_scan(spark, path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("line"))


def read_data_lines(spark: SparkSession, path) -> DataFrame:
    """The ``line`` column of every file under ``path``, without headers.

    Drops the first line of every file, and blank lines.  First lines are
    found by their position in the scan: a light pass over the text finds
    one row number per file, which is broadcast when there are at most
    :data:`MAX_BROADCAST_SPLITS` files.
    """
    scan = _text_scan(spark, path)
    rows = with_split_position(scan)
    headers = (rows.where(F.col("block_start") == 0).groupBy("source_file")
               .agg(F.min("row_id").alias("row_id")).select("row_id"))
    if len(scan.inputFiles()) <= MAX_BROADCAST_SPLITS:
        headers = F.broadcast(headers)
    return rows.join(headers, "row_id", "left_anti").where(~is_blank_line("line")).select("line")


def read_export_lines(spark: SparkSession, path, except_files: Sequence[str] = ()) -> DataFrame:
    """Lines of every file under ``path`` as ``(source_file, line_no, line)``.

    Files named in ``except_files``, as in ``source_file``, are not read.

    Files are split across tasks, so a line's number is the number of
    lines in the earlier splits of its file plus its position in its own
    split.  A first pass counts the lines of every split (one small row
    per split); the second pass adds those offsets with a broadcast join
    when the number of splits is within :data:`MAX_BROADCAST_SPLITS`.
    The row position comes from ``monotonically_increasing_id``, which
    is stable for an unchanged file listing, so a re-run task yields the
    same numbers.
    """
    scan = _text_scan(spark, path)
    if except_files:
        scan = scan.where(~F.col("_metadata.file_path").isin(list(except_files)))
    split_bound = len(scan.inputFiles()) + scan.rdd.getNumPartitions()
    return number_lines(with_split_position(scan), split_bound)


def with_split_position(text: DataFrame) -> DataFrame:
    """Text rows with their file, split start and position in the scan."""
    return text.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"))


def number_lines(rows: DataFrame, split_bound: int | None = None) -> DataFrame:
    """Line numbers within each file from split starts and row positions.

    ``rows`` comes from :func:`with_split_position`.  ``split_bound`` is
    an upper bound on the number of file splits; when it is known and
    small the per-split offsets are broadcast, otherwise adaptive
    execution picks the join from their measured size.
    """
    keyed = rows.withColumn("_file", F.xxhash64("source_file"))
    per_split = (keyed.groupBy("_file", "source_file", "block_start")
                 .agg(F.min("row_id").alias("first_row_id"),
                      F.count(F.lit(1)).alias("num_lines")))
    earlier = Window.partitionBy("source_file").orderBy("block_start")
    offsets = per_split.select(
        F.col("_file").alias("_o_file"), F.col("block_start").alias("_o_start"),
        "first_row_id", "num_lines",
        (F.sum("num_lines").over(earlier) - F.col("num_lines")).alias("lines_before"))
    if split_bound is not None and split_bound <= MAX_BROADCAST_SPLITS:
        offsets = F.broadcast(offsets)
    # Files are matched by a 64-bit hash of their path to keep the
    # offsets small; the row-position range makes the match exact even
    # if two paths shared a hash, since the ranges of splits never overlap.
    same_split = ((F.col("_file") == F.col("_o_file"))
                  & (F.col("block_start") == F.col("_o_start"))
                  & (F.col("row_id") >= F.col("first_row_id"))
                  & (F.col("row_id") < F.col("first_row_id") + F.col("num_lines")))
    return (keyed.join(offsets, same_split)
            .select("source_file",
                    (F.col("lines_before") + F.col("row_id")
                     - F.col("first_row_id") + F.lit(1)).alias("line_no"),
                    "line"))


def drop_header_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Drop every line that starts with the header prefix, wherever it is.

    Case and leading spaces matter, so ``' book_id,...'`` is data.
    Dropping twice changes nothing.
    """
    return lines.where(~F.col("line").startswith(prefix))


def count_fields(line="line") -> Column:
    """Number of fields of a line (a blank line has one empty field)."""
    return F.size(raw_fields(line))


def split_lines(lines: DataFrame, num_fields: int,
                keep=("source_file", "line_no")) -> DataFrame:
    """Split lines into ``num_fields`` string columns ``f1 .. fN``.

    Keeps the ``keep`` columns (by default ``source_file`` and
    ``line_no``), adds ``num_fields`` (fields
    found, extra ones only counted).  Fields are untrimmed; missing ones
    are NULL and empty ones are empty strings.  The line is scanned once;
    only the fields asked for are unquoted.
    """
    parts = lines.select(*keep, raw_fields("line").alias("_raw"))
    return parts.select(
        *keep,
        F.size("_raw").alias("num_fields"),
        *[unquote(field("_raw", i)).alias(f"f{i}") for i in range(1, num_fields + 1)])


def leading_columns(lines: DataFrame, names, wanted, min_fields: int,
                    keep=()) -> DataFrame:
    """Lines with at least ``min_fields`` fields, with the ``wanted`` fields.

    ``names`` gives the field names by position.  Only the fields up to
    the last one needed are read from each line, and only the wanted
    ones are unquoted, so long texts after them cost nothing.
    """
    positions = [names.index(w) + 1 for w in wanted]
    n = max([min_fields] + positions)
    fields, has_at_least = leading_fields("line", n)
    return (lines.where(has_at_least(min_fields))
            .select(*keep, *[unquote(fields[p - 1]).alias(w)
                             for p, w in zip(positions, wanted)]))


def typed_value(text: Column, data_type: T.DataType) -> Column:
    """One field converted by the typed-load rule: empty or missing text
    and numbers not written exactly in the column's type become NULL."""
    present = F.when(text != F.lit(""), text)
    if isinstance(data_type, T.DoubleType):
        return parse_exact_double(present)
    if isinstance(data_type, T.LongType):
        return parse_exact_long(present)
    if isinstance(data_type, T.IntegerType):
        return parse_exact_int(present)
    return present


def is_blank_line(line="line") -> Column:
    """True for a line that holds nothing but spaces and control characters."""
    return is_blank(line)


def typed_load(lines: DataFrame, schema: T.StructType, columns=None) -> DataFrame:
    """Typed rows from export lines, by position, with a declared schema.

    The first line of every file (``line_no`` 1) is its header and is
    skipped; blank lines are skipped.  Every other line gives one row,
    whatever its values: a value that fails its type becomes NULL and
    extra fields are ignored.  Text keeps its spaces and case.

    ``columns`` is as for :func:`typed_rows`.
    """
    return typed_rows(lines.where((F.col("line_no") > 1) & ~is_blank_line("line")), schema, columns)


def typed_rows(lines: DataFrame, schema: T.StructType, columns=None) -> DataFrame:
    """Typed rows from data lines, one per line.

    ``columns`` limits the result to some columns of the schema; lines
    are then read only up to the last of them, so long texts after it
    are never scanned.  Each field is unquoted once into its own column
    and only then converted, so every regular expression runs once per
    field.
    """
    if columns is None:
        return typed_from_fields(split_lines(lines, len(schema.fields), keep=()), schema)
    positions = [schema.names.index(c) + 1 for c in columns]
    fields, _ = leading_fields("line", max(positions))
    texts = lines.select(*[unquote(fields[p - 1]).alias(c) for p, c in zip(positions, columns)])
    return texts.select(*[typed_value(F.col(c), schema[c].dataType).alias(c)
                          for c in columns])


def typed_from_fields(fields: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns from split text fields ``f1 .. fN`` by position."""
    return fields.select(*[
        typed_value(F.col(f"f{i + 1}"), f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)])


def load_books_lines(book_lines: DataFrame, columns=None) -> DataFrame:
    """Catalog export lines loaded into the declared eight-column schema
    (or the ``columns`` of it that are needed)."""
    return typed_load(book_lines, BOOKS_SCHEMA, columns)


def load_reviews_lines(review_lines: DataFrame, columns=None) -> DataFrame:
    """Review export lines loaded into the declared eleven-column schema
    (or the ``columns`` of it that are needed)."""
    return typed_load(review_lines, REVIEWS_SCHEMA, columns)


def _typed_load_sql(table: str, schema: T.StructType) -> str:
    from shelfwise.sqltext import split_fields_sql, trim_sql
    decimal = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    cols = []
    for i, f in enumerate(schema.fields, start=1):
        v = f"nullif(f[{i}], '')"
        if isinstance(f.dataType, T.DoubleType):
            e = (f"CASE WHEN regexp_full_match({v}, '{decimal}') AND isfinite(TRY_CAST({v} AS DOUBLE)) "
                 f"THEN TRY_CAST({v} AS DOUBLE) END")
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            sql_type = "BIGINT" if isinstance(f.dataType, T.LongType) else "INTEGER"
            e = f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS {sql_type}) END"
        else:
            e = v
        cols.append(f"{e} AS {f.name}")
    return (f"SELECT {', '.join(cols)} FROM (SELECT {split_fields_sql('line')} AS f "
            f"FROM {table} WHERE line_no > 1 AND {trim_sql('line')} <> '')")


# Typed loads of the stored export lines, as DuckDB statements.
LOAD_BOOKS_CSV_SQL = _typed_load_sql("book_lines", BOOKS_SCHEMA)
LOAD_REVIEWS_CSV_SQL = _typed_load_sql("review_lines", REVIEWS_SCHEMA)
