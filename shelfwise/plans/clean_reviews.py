"""One load of review export files into clean reviews and a quarantine of bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import parse_exact_int, trim_ascii
from shelfwise.functions.dates import written_instant
from shelfwise.schemas import REVIEW_COLUMNS, REVIEW_HEADER_PREFIX
from shelfwise.session import staged
from shelfwise.sources.files import require_new_folder
from shelfwise.sources.lines import drop_header_lines, read_export_lines, split_lines
from shelfwise.sqltext import split_fields_sql, trim_sql, written_instant_sql

IDS = ["user_id", "book_id", "review_id"]
DATES = ["date_added", "date_updated", "read_at", "started_at"]
COUNTS = ["n_votes", "n_comments"]


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line but headers as typed fields, with the ``reason`` why it is bad, NULL for good ones.

    Keeps ``source_file`` and ``line_no``, and the ``line`` of bad ones.
    """
    split = split_lines(drop_header_lines(lines, REVIEW_HEADER_PREFIX), len(REVIEW_COLUMNS), ("source_file", "line_no", "line"))
    text = {c: F.col(f"f{i}") if c == "review_text" else trim_ascii(f"f{i}") for i, c in enumerate(REVIEW_COLUMNS, 1)}
    fields = split.select("source_file", "line_no", "line", "num_fields", *(c.alias(name) for name, c in text.items()))
    instants = fields.withColumns({c: written_instant(c) for c in DATES})
    reason = (F.when(F.col("num_fields") < len(REVIEW_COLUMNS), "too few fields")
              .when(F.array_contains(F.array(*IDS), ""), "missing id")
              .when(~F.col("rating").rlike(r"\A[0-5]\z"), "bad rating")
              .when(F.col("date_added").isNull(), "bad date added"))
    return (instants.withColumn("reason", reason)
            .withColumns({c: parse_exact_int(F.col(c)) for c in COUNTS})
            .withColumns({"rating": F.expr("try_cast(rating as int)"), "line": F.when(F.col("reason").isNotNull(), F.col("line"))})
            .drop("num_fields"))


def current_reviews(judged: DataFrame) -> DataFrame:
    """One row per review id of the good lines: the one updated last, equal ones by their place in the export.

    An unreadable ``date_updated`` counts as oldest.
    """
    place = ["date_updated", "source_file", "line_no"]
    rest = [c for c in REVIEW_COLUMNS if c not in (*place, "review_id")]
    return (judged.where("reason is null").groupBy("review_id").agg(F.max(F.struct(*place, *rest)).alias("last"))
            .select("review_id", "last.*").select(REVIEW_COLUMNS))


def run_clean_reviews(spark: SparkSession, reviews_path: str, output: str) -> None:
    """Write ``clean`` and ``quarantine`` tables of all files under a folder into a new output folder.

    The lines are split once.  ``quarantine`` holds every bad line with its
    ``source_file``, ``line_no`` and ``reason``.
    """
    require_new_folder(spark, output)
    judged = staged(judged_lines(read_export_lines(spark, reviews_path)), "judged-review-lines")
    current_reviews(judged).write.parquet(f"{output}/clean")
    (judged.where("reason is not null").select("source_file", "line_no", "line", "reason")
     .write.parquet(f"{output}/quarantine"))


def _field(name: str) -> str:
    return trim_sql(f"f[{REVIEW_COLUMNS.index(name) + 1}]")


def _whole_number_sql(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


CLEAN_REVIEWS_SQL = f"""
WITH s AS (SELECT source_file, line_no, {split_fields_sql('line')} AS f FROM review_lines
           WHERE NOT starts_with(line, '{REVIEW_HEADER_PREFIX}')),
t AS (SELECT source_file, line_no, {', '.join(f'{_field(c)} AS {c}' for c in IDS)}, {_field('rating')} AS stars, f[5] AS review_text,
             {', '.join(f"{written_instant_sql(_field(c))} AT TIME ZONE 'UTC' AS {c}" for c in DATES)},
             {', '.join(f'{_whole_number_sql(_field(c))} AS {c}' for c in COUNTS)}
      FROM s WHERE len(f) >= 11)
SELECT user_id, book_id, review_id, CAST(stars AS INTEGER) AS rating, review_text, {', '.join(DATES + COUNTS)} FROM t
WHERE user_id <> '' AND book_id <> '' AND review_id <> '' AND regexp_full_match(stars, '[0-5]') AND date_added IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY date_updated DESC NULLS LAST, source_file DESC, line_no DESC) = 1
"""
