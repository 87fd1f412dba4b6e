"""Queries over raw export lines.

The line-parsing jobs read export files line by line: header lines are
dropped wherever they occur (exports are sometimes concatenated), each
line is split into CSV fields on its own, lines with too few fields are
dropped and values are trimmed before use.  The functions here take the
line form ``(source_file, line_no, line)`` and express each of those
steps, plus the reports computed by those rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import is_four_digit, parse_decimal, trim_ascii
from shelfwise.plans import reports
from shelfwise.schemas import (
    BOOK_COLUMNS, BOOK_HEADER_PREFIX, REVIEW_COLUMNS, REVIEW_HEADER_PREFIX,
)
from shelfwise.functions.fields import leading_fields, unquote
from shelfwise.sources.lines import (
    drop_header_lines, leading_columns, split_lines,
)
from shelfwise.sqltext import (
    mean_sql, parse_decimal_sql, raw_fields_sql, round3_sql, split_fields_sql, trim_sql,
)

# Fields each line-parsing job needs before it looks at a line.
REVIEW_MIN_FIELDS = 4
BOOK_MIN_FIELDS_BY_YEAR = 6
BOOK_MIN_FIELDS_FOR_TITLE = 2


def _tagged(lines: DataFrame, table: str) -> DataFrame:
    return lines.select(F.lit(table).alias("table"), "source_file", "line_no", "line")


def split_book_lines(book_lines: DataFrame) -> DataFrame:
    """Catalog lines without headers, split into ``f1 .. f8``."""
    return split_lines(drop_header_lines(book_lines, BOOK_HEADER_PREFIX), 8)


def split_review_lines(review_lines: DataFrame) -> DataFrame:
    """Review lines without headers, split into ``f1 .. f11``."""
    return split_lines(drop_header_lines(review_lines, REVIEW_HEADER_PREFIX), 11)


def _split_sql(table: str, prefix: str, n: int) -> str:
    cols = ", ".join(f"f[{i}] AS f{i}" for i in range(1, n + 1))
    return f"""
WITH s AS (SELECT source_file, line_no, {split_fields_sql('line')} AS f
           FROM {table} WHERE NOT starts_with(line, '{prefix}'))
SELECT source_file, line_no, CAST(len(f) AS INTEGER) AS num_fields, {cols} FROM s
"""


SPLIT_BOOK_LINES_SQL = _split_sql("book_lines", BOOK_HEADER_PREFIX, 8)
SPLIT_REVIEW_LINES_SQL = _split_sql("review_lines", REVIEW_HEADER_PREFIX, 11)


def drop_all_header_lines(book_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Non-header lines of both exports, tagged with their table."""
    return (_tagged(drop_header_lines(book_lines, BOOK_HEADER_PREFIX), "book_lines")
            .unionByName(_tagged(drop_header_lines(review_lines, REVIEW_HEADER_PREFIX),
                                 "review_lines")))


DROP_HEADER_LINES_SQL = f"""
SELECT 'book_lines' AS "table", source_file, line_no, line FROM book_lines
WHERE NOT starts_with(line, '{BOOK_HEADER_PREFIX}')
UNION ALL
SELECT 'review_lines', source_file, line_no, line FROM review_lines
WHERE NOT starts_with(line, '{REVIEW_HEADER_PREFIX}')
"""


def filter_min_fields(book_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Lines meeting each job's minimum field count, one row per threshold.

    Review lines need 4 fields; catalog lines are checked against 6 (the
    yearly report) and 2 (the join).  Header lines are not removed here.
    Each line is read only up to the largest threshold.
    """
    def meets(lines, table, thresholds):
        _, has_at_least = leading_fields("line", max(thresholds))
        flagged = lines.select("source_file", "line_no",
                               *[has_at_least(t).alias(f"_has{t}") for t in thresholds])
        return (flagged.select(
                    F.lit(table).alias("table"),
                    F.explode(F.array(*[F.struct(F.lit(t).alias("threshold"),
                                                 F.col(f"_has{t}").alias("ok"))
                                        for t in thresholds])).alias("_t"),
                    "source_file", "line_no")
                .where(F.col("_t.ok"))
                .select("table", F.col("_t.threshold").alias("threshold"),
                        "source_file", "line_no"))
    return (meets(review_lines, "review_lines", [REVIEW_MIN_FIELDS])
            .unionByName(meets(book_lines, "book_lines",
                               [BOOK_MIN_FIELDS_BY_YEAR, BOOK_MIN_FIELDS_FOR_TITLE])))


FILTER_MIN_FIELDS_SQL = f"""
WITH r AS (SELECT source_file, line_no, len({raw_fields_sql('line')}) AS n FROM review_lines),
b AS (SELECT source_file, line_no, len({raw_fields_sql('line')}) AS n FROM book_lines)
SELECT 'review_lines' AS "table", 4 AS threshold, source_file, line_no FROM r WHERE n >= 4
UNION ALL SELECT 'book_lines', 6, source_file, line_no FROM b WHERE n >= 6
UNION ALL SELECT 'book_lines', 2, source_file, line_no FROM b WHERE n >= 2
"""


def tag_book_and_review_lines(book_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Catalog and review lines in one relation keyed by trimmed book id.

    Catalog lines with 2+ fields give side 'B' with the trimmed title as
    value; review lines with 4+ fields give side 'R' with the trimmed
    rating text.  Blank ids, and blank review ratings, drop the line.
    """
    keep = ("source_file", "line_no")
    b = leading_columns(drop_header_lines(book_lines, BOOK_HEADER_PREFIX), BOOK_COLUMNS,
                        ["book_id", "title"], BOOK_MIN_FIELDS_FOR_TITLE, keep)
    b = b.select(F.lit("B").alias("side"), trim_ascii("book_id").alias("book_id"),
                 trim_ascii("title").alias("value"), *keep)
    r = leading_columns(drop_header_lines(review_lines, REVIEW_HEADER_PREFIX), REVIEW_COLUMNS,
                        ["book_id", "rating"], REVIEW_MIN_FIELDS, keep)
    r = (r.select(F.lit("R").alias("side"), trim_ascii("book_id").alias("book_id"),
                  trim_ascii("rating").alias("value"), *keep)
         .where(F.col("value") != F.lit("")))
    return b.unionByName(r).where(F.col("book_id") != F.lit(""))


TAG_BOOK_AND_REVIEW_LINES_SQL = f"""
WITH b AS (SELECT source_file, line_no, {split_fields_sql('line')} AS f FROM book_lines
           WHERE NOT starts_with(line, '{BOOK_HEADER_PREFIX}')),
r AS (SELECT source_file, line_no, {split_fields_sql('line')} AS f FROM review_lines
      WHERE NOT starts_with(line, '{REVIEW_HEADER_PREFIX}')),
t AS (
  SELECT 'B' AS side, {trim_sql('f[1]')} AS book_id, {trim_sql('f[2]')} AS value,
         source_file, line_no FROM b WHERE len(f) >= 2
  UNION ALL
  SELECT 'R', {trim_sql('f[2]')}, {trim_sql('f[4]')}, source_file, line_no
  FROM r WHERE len(f) >= 4 AND {trim_sql('f[4]')} <> '')
SELECT * FROM t WHERE book_id <> ''
"""


def parse_catalog_ratings(book_lines: DataFrame) -> DataFrame:
    """Rating field of every catalog data line with 4+ fields, parsed.

    ``raw`` is field 4 untouched; ``rating`` is its trimmed text read as
    a finite decimal number, NULL when it is anything else.
    """
    s = leading_columns(drop_header_lines(book_lines, BOOK_HEADER_PREFIX), BOOK_COLUMNS,
                        ["average_rating"], 4, ("source_file", "line_no"))
    return s.select("source_file", "line_no", F.col("average_rating").alias("raw"),
                    parse_decimal("average_rating").alias("rating"))


PARSE_CATALOG_RATINGS_SQL = f"""
WITH s AS (SELECT source_file, line_no, {split_fields_sql('line')} AS f FROM book_lines
           WHERE NOT starts_with(line, '{BOOK_HEADER_PREFIX}'))
SELECT source_file, line_no, f[4] AS raw, {parse_decimal_sql('f[4]')} AS rating
FROM s WHERE len(f) >= 4
"""


def rejected_line_counts(book_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Lines the line-parsing reports drop, counted per file and reason.

    Each line gets the first reason that applies, in this order:
    ``header``, ``few_fields``, ``bad_year`` (catalog only),
    ``blank_rating``, ``bad_rating`` (catalog only).  Accepted lines are
    not listed.  The rules are those of the yearly catalog report and
    the rating label histogram.
    """
    def first_fields(lines, prefix, n, wanted):
        fields, has_at_least = leading_fields("line", n)
        return lines.select(
            "source_file", F.col("line").startswith(prefix).alias("_header"),
            has_at_least(n).alias("_enough"),
            *[unquote(fields[i - 1]).alias(f"f{i}") for i in wanted])
    books = first_fields(book_lines, BOOK_HEADER_PREFIX, BOOK_MIN_FIELDS_BY_YEAR, [4, 6])
    book_reason = (F.when(F.col("_header"), "header")
                   .when(~F.col("_enough"), "few_fields")
                   .when(~is_four_digit(trim_ascii("f6")), "bad_year")
                   .when(trim_ascii("f4") == F.lit(""), "blank_rating")
                   .when(parse_decimal("f4").isNull(), "bad_rating"))
    reviews = first_fields(review_lines, REVIEW_HEADER_PREFIX, REVIEW_MIN_FIELDS, [4])
    review_reason = (F.when(F.col("_header"), "header")
                     .when(~F.col("_enough"), "few_fields")
                     .when(trim_ascii("f4") == F.lit(""), "blank_rating"))
    tagged = (books.select(F.lit("book_lines").alias("table"), "source_file",
                           book_reason.alias("reason"))
              .unionByName(reviews.select(F.lit("review_lines").alias("table"),
                                          "source_file", review_reason.alias("reason"))))
    return (tagged.where(F.col("reason").isNotNull())
            .groupBy("table", "source_file", "reason")
            .agg(F.count(F.lit(1)).alias("num_lines")))


REJECTED_LINE_COUNTS_SQL = f"""
WITH b AS (SELECT source_file, starts_with(line, '{BOOK_HEADER_PREFIX}') AS h,
                  {split_fields_sql('line')} AS f FROM book_lines),
r AS (SELECT source_file, starts_with(line, '{REVIEW_HEADER_PREFIX}') AS h,
             {split_fields_sql('line')} AS f FROM review_lines),
t AS (
  SELECT 'book_lines' AS "table", source_file,
         CASE WHEN h THEN 'header' WHEN len(f) < 6 THEN 'few_fields'
              WHEN NOT coalesce(regexp_full_match({trim_sql('f[6]')}, '[0-9]{{4}}'), false) THEN 'bad_year'
              WHEN {trim_sql('f[4]')} = '' THEN 'blank_rating'
              WHEN {parse_decimal_sql('f[4]')} IS NULL THEN 'bad_rating' END AS reason
  FROM b
  UNION ALL
  SELECT 'review_lines', source_file,
         CASE WHEN h THEN 'header' WHEN len(f) < 4 THEN 'few_fields'
              WHEN {trim_sql('f[4]')} = '' THEN 'blank_rating' END
  FROM r)
SELECT "table", source_file, reason, count(*) AS num_lines FROM t
WHERE reason IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Reports by the line-parsing rules


def raw_books(book_lines: DataFrame, min_fields: int, columns=None) -> DataFrame:
    """Catalog data lines with at least ``min_fields`` fields, as text columns.

    ``columns`` picks the fields to return (all eight by default); a line
    is read only up to the last field needed.
    """
    return leading_columns(drop_header_lines(book_lines, BOOK_HEADER_PREFIX), BOOK_COLUMNS,
                           list(columns or BOOK_COLUMNS), min_fields)


def raw_reviews(review_lines: DataFrame, min_fields: int = REVIEW_MIN_FIELDS,
                columns=None) -> DataFrame:
    """Review data lines with at least ``min_fields`` fields, as text columns.

    ``columns`` picks the fields to return (all eleven by default); a line
    is read only up to the last field needed, so the review text, which
    follows the rating, is not scanned when it is not asked for.
    """
    return leading_columns(drop_header_lines(review_lines, REVIEW_HEADER_PREFIX),
                           REVIEW_COLUMNS, list(columns or REVIEW_COLUMNS), min_fields)


def rating_label_histogram_lines(review_lines: DataFrame) -> DataFrame:
    """Rating label histogram of review export lines.

    Lines with fewer than 4 fields are dropped; the label is the trimmed
    rating field, blank labels are dropped, and there is no numeric
    check ('4', '4.0' and 'x' are separate labels).
    """
    return reports.rating_label_histogram(raw_reviews(review_lines, columns=["rating"]))


RATING_LABEL_HISTOGRAM_LINES_SQL = f"""
WITH s AS (SELECT {split_fields_sql('line')} AS f FROM review_lines
           WHERE NOT starts_with(line, '{REVIEW_HEADER_PREFIX}')),
k AS (SELECT {trim_sql('f[4]')} AS rating FROM s WHERE len(f) >= 4)
SELECT rating, count(*) AS num_reviews FROM k WHERE rating <> '' GROUP BY 1 ORDER BY 1
"""


def avg_rating_by_year_lines(book_lines: DataFrame) -> DataFrame:
    """Yearly mean catalog rating of catalog export lines.

    Lines need 6 fields; the year is the trimmed sixth field and must be
    four ASCII digits; the rating is the trimmed fourth field read as a
    finite decimal number, else the line is dropped.
    """
    return reports.avg_rating_by_year(
        raw_books(book_lines, BOOK_MIN_FIELDS_BY_YEAR, ["publication_year", "average_rating"]))


AVG_RATING_BY_YEAR_LINES_SQL = f"""
WITH s AS (SELECT {split_fields_sql('line')} AS f FROM book_lines
           WHERE NOT starts_with(line, '{BOOK_HEADER_PREFIX}')),
k AS (SELECT {trim_sql('f[6]')} AS publication_year, {parse_decimal_sql('f[4]')} AS rating
      FROM s WHERE len(f) >= 6)
SELECT publication_year, {round3_sql(mean_sql('rating'))} AS avg_rating,
       count(*) AS num_books
FROM k WHERE regexp_full_match(publication_year, '[0-9]{{4}}') AND rating IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def book_review_stats_lines(book_lines: DataFrame, review_lines: DataFrame,
                            default_title: str = reports.UNKNOWN_TITLE) -> DataFrame:
    """Per-book review statistics of catalog and review export lines.

    Catalog lines need 2 fields (id, title), review lines 4 (id in the
    second field, rating in the fourth).  Ids and values are trimmed;
    blank ids or ratings drop the line and a rating counts when it is a
    finite decimal number.  Reviews of ids without a catalog line get
    ``default_title``.
    """
    books = raw_books(book_lines, BOOK_MIN_FIELDS_FOR_TITLE, ["book_id", "title"])
    reviews = raw_reviews(review_lines, columns=["book_id", "rating"])
    return reports.book_review_stats(books, reviews, default_title)


BOOK_REVIEW_STATS_LINES_SQL = f"""
WITH bs AS (SELECT {split_fields_sql('line')} AS f FROM book_lines
            WHERE NOT starts_with(line, '{BOOK_HEADER_PREFIX}')),
rs AS (SELECT {split_fields_sql('line')} AS f FROM review_lines
       WHERE NOT starts_with(line, '{REVIEW_HEADER_PREFIX}')),
t AS (SELECT {trim_sql('f[1]')} AS book_id, max({trim_sql('f[2]')}) AS title
      FROM bs WHERE len(f) >= 2 AND {trim_sql('f[1]')} <> '' GROUP BY 1),
r AS (SELECT {trim_sql('f[2]')} AS book_id, {parse_decimal_sql('f[4]')} AS rating
      FROM rs WHERE len(f) >= 4),
s AS (SELECT book_id, count(*) AS review_count, {mean_sql('rating')} AS m
      FROM r WHERE book_id <> '' AND rating IS NOT NULL GROUP BY 1)
SELECT s.book_id, coalesce(t.title, 'UNKNOWN_TITLE') AS title, s.review_count,
       {round3_sql('s.m')} AS avg_review_rating
FROM s LEFT JOIN t ON s.book_id = t.book_id ORDER BY 1
"""
