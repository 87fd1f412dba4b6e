"""The most reviewed books of every week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import trim_ascii
from shelfwise.functions.dates import monday_of, written_day
from shelfwise.sqltext import trim_sql, written_day_sql

PLACES = 10


def weekly_review_counts(reviews: DataFrame) -> DataFrame:
    """``(week_start, book_id, num_reviews)`` by the week of ``date_added`` as written; weeks start on Monday.

    Reviews without a book or a real date do not count; all others do.
    """
    return (reviews.select(monday_of(written_day("date_added")).alias("week_start"), trim_ascii("book_id").alias("book_id"))
            .where("week_start is not null and book_id <> ''")
            .groupBy("week_start", "book_id").agg(F.count("*").alias("num_reviews")))


def weekly_places(counts: DataFrame, places: int = PLACES) -> DataFrame:
    """The ``places`` most reviewed books of each week with their ``position``, equal ones by id."""
    order = Window.partitionBy("week_start").orderBy(F.desc("num_reviews"), "book_id")
    return (counts.withColumn("position", F.row_number().over(order)).where(F.col("position") <= places)
            .select("week_start", "position", "book_id", "num_reviews"))


WEEKLY_PLACES_SQL = f"""
WITH c AS (SELECT date_trunc('week', {written_day_sql('date_added')})::DATE AS week_start, {trim_sql('book_id')} AS book_id,
                  count(*) AS num_reviews FROM reviews GROUP BY 1, 2)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY num_reviews DESC, book_id) AS position, book_id, num_reviews
FROM c WHERE week_start IS NOT NULL AND book_id <> '' QUALIFY position <= 10
"""
