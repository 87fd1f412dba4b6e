"""Review versions.

A review can be exported again after its reader edited it: the same
``review_id``, user and book with a new rating, text and ``date_updated``.
Reports that should count each review once keep only its newest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import is_present
from shelfwise.schemas import REVIEW_COLUMNS

# Review dates look like 'Tue Nov 17 11:37:35 -0800 2009': day of week,
# month, day, time, UTC offset, year.  Spark's parser does not read day
# names, so the (redundant) day of week is dropped before parsing.
REVIEW_DATE_PATTERN = "MMM dd HH:mm:ss Z yyyy"
_DAY_NAME = r"\A[A-Za-z]{3} "


def review_timestamp(c) -> Column:
    """Instant of a review date string; NULL when empty or unparsable."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(F.regexp_replace(c, _DAY_NAME, ""), F.lit(REVIEW_DATE_PATTERN))


def latest_review_versions(reviews: DataFrame) -> DataFrame:
    """One row per review id: its version with the latest ``date_updated``.

    Exact repeats collapse into one row; versions with equal update times
    are decided by comparing the whole rows, so the pick is
    deterministic.  Rows whose review id is missing or empty cannot be matched to other
    versions and are kept as they are.  The newest version is a maximum,
    computed partially in every task, so a review id with very many
    versions never gathers them in one place.
    """
    versions = F.struct(review_timestamp("date_updated").alias("_updated"),
                        *[F.col(c) for c in REVIEW_COLUMNS])
    newest = (reviews.where(is_present("review_id"))
              .groupBy("review_id").agg(F.max(versions).alias("_v"))
              .select(*[F.col("_v")[c].alias(c) for c in REVIEW_COLUMNS]))
    return newest.unionByName(reviews.where(~is_present("review_id"))
                              .select(*REVIEW_COLUMNS))


_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in REVIEW_COLUMNS)

LATEST_REVIEW_VERSIONS_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER (
      PARTITION BY review_id
      ORDER BY try_strptime(regexp_replace(date_updated, '^[A-Za-z]{{3}} ', ''),
                            '%b %d %H:%M:%S %z %Y') DESC NULLS LAST, {_ORDER}) AS k
  FROM reviews WHERE review_id <> '')
SELECT {', '.join(REVIEW_COLUMNS)} FROM v WHERE k = 1
UNION ALL
SELECT {', '.join(REVIEW_COLUMNS)} FROM reviews WHERE coalesce(review_id, '') = ''
"""


# Rows per block of the stored order; running maxima are computed inside
# blocks and carried across them, so no window ever holds more rows.
ARRIVAL_BLOCK_ROWS = 1_000_000


def late_review_arrivals(reviews: DataFrame, min_days_late: float = 7.0,
                         block_rows: int = ARRIVAL_BLOCK_ROWS) -> DataFrame:
    """Reviews stored well after newer ones: how late rows arrive.

    Reviews are exported roughly in ``date_added`` order.  For every row,
    in stored order (file, then row within the file), the newest
    ``date_added`` of all earlier rows is found; the row is late when its
    own date is more than ``min_days_late`` days before that.  The answer
    tells how much lateness a stream over the export must tolerate.

    ``reviews`` must be read straight from files, since the stored order
    comes from the file metadata.  The running maximum is computed in
    blocks of ``block_rows`` consecutive rows: a window inside each block
    (never more rows than that) plus the maximum of all earlier blocks,
    taken from a small per-block table.
    """
    rows = reviews.select(
        "review_id", "user_id", "book_id", "date_added",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
        review_timestamp("date_added").alias("_added"))
    rows = rows.withColumn("_block", F.expr(f"_row div {int(block_rows)}"))
    per_block = rows.groupBy("_file", "_block").agg(F.max("_added").alias("_block_max"))
    earlier_blocks = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("_file", "_block",
                               F.max("_block_max").over(earlier_blocks).alias("_carry"))
    earlier_rows = (Window.partitionBy("_file", "_block").orderBy("_row")
                    .rowsBetween(Window.unboundedPreceding, -1))
    scanned = rows.withColumn("_before", F.max("_added").over(earlier_rows))
    newest = F.greatest("_before", "_carry")
    late_seconds = F.unix_timestamp(newest) - F.unix_timestamp("_added")
    return (scanned.join(carried, ["_file", "_block"], "left")
            .select("review_id", "user_id", "book_id", "date_added",
                    newest.alias("newest_earlier_added"),
                    (late_seconds / F.lit(86400.0)).alias("days_late"))
            .where(F.col("days_late") > F.lit(min_days_late)))


# DuckDB statement over ``reviews_in_order``: the reviews with the
# ``filename`` and ``file_row_number`` columns of DuckDB's Parquet reader.
LATE_REVIEW_ARRIVALS_SQL = """
WITH t AS (
  SELECT review_id, user_id, book_id, date_added, filename, file_row_number,
         try_strptime(regexp_replace(date_added, '^[A-Za-z]{3} ', ''),
                      '%b %d %H:%M:%S %z %Y') AS added
  FROM reviews_in_order),
w AS (
  SELECT *, max(added) OVER (ORDER BY filename, file_row_number
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM t)
SELECT review_id, user_id, book_id, date_added,
       (epoch(newest) - epoch(added)) / 86400.0 AS days_late
FROM w WHERE (epoch(newest) - epoch(added)) / 86400.0 > 7
"""


def review_date_anomalies(reviews: DataFrame) -> DataFrame:
    """Review date problems per year of ``date_added``.

    One row per year of ``date_added`` as written (the reader's local
    year; NULL for rows whose date does not parse): ``num_reviews``, ``num_bad_added`` (a
    non-empty ``date_added`` that does not parse), ``num_bad_updated``
    (same for ``date_updated``) and ``num_updated_before_added`` (both
    parse and the update is earlier).  Ordered by year, NULL first.
    """
    added = review_timestamp("date_added")
    updated = review_timestamp("date_updated")

    def bad(raw, parsed):
        return F.count_if((F.col(raw) != F.lit("")) & parsed.isNull())
    year = F.when(added.isNotNull(), F.substring("date_added", -4, 4).cast("int"))
    return (reviews.groupBy(year.alias("year"))
            .agg(F.count(F.lit(1)).alias("num_reviews"),
                 bad("date_added", added).alias("num_bad_added"),
                 bad("date_updated", updated).alias("num_bad_updated"),
                 F.count_if(updated < added).alias("num_updated_before_added"))
            .orderBy(F.asc_nulls_first("year")))


REVIEW_DATE_ANOMALIES_SQL = """
WITH t AS (
  SELECT date_added, date_updated,
         try_strptime(regexp_replace(date_added, '^[A-Za-z]{3} ', ''),
                      '%b %d %H:%M:%S %z %Y') AS added,
         try_strptime(regexp_replace(date_updated, '^[A-Za-z]{3} ', ''),
                      '%b %d %H:%M:%S %z %Y') AS updated
  FROM reviews)
SELECT CASE WHEN added IS NOT NULL THEN CAST(right(date_added, 4) AS INTEGER) END AS year,
       count(*) AS num_reviews,
       count_if(coalesce(date_added <> '' AND added IS NULL, false)) AS num_bad_added,
       count_if(coalesce(date_updated <> '' AND updated IS NULL, false)) AS num_bad_updated,
       count_if(coalesce(updated < added, false)) AS num_updated_before_added
FROM t GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
