"""Reviews over time: ratings as they stood in past years, and sudden floods of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import exact_sum, mean_of, round_half_up_2, trim_ascii
from shelfwise.functions.dates import monday_of, written_day, written_instant
from shelfwise.sqltext import mean_sql, round2_sql, trim_sql, written_day_sql, written_instant_sql


def reviews_as_of(reviews: DataFrame) -> DataFrame:
    """Each review's version at the end of every year, up to the newest year of any version.

    A version holds from the later of ``date_added`` and ``date_updated``;
    years are in UTC.  Among versions of one
    instant the greatest rating wins, then the greatest book id.  Rows
    without a review id or any readable date are left out.

    Only the last version of a review in each year is kept before the gaps
    between its years are filled, so nothing grows with the number of edits.
    """
    year = F.year(F.date_from_unix_date(F.floor(F.unix_seconds("v.valid_from") / 86400).cast("int")))
    versions = (reviews.select(
        trim_ascii("review_id").alias("review_id"),
        F.struct(F.greatest(written_instant("date_added"), written_instant("date_updated")).alias("valid_from"),
                 "rating", trim_ascii("book_id").alias("book_id")).alias("v"))
        .where("review_id <> '' and v.valid_from is not null"))
    last = versions.groupBy("review_id", year.alias("from_year")).agg(F.max("v").alias("v"))
    newest = versions.agg(F.max(year)).first()[0]
    following = F.lead("from_year", 1, (newest or 0) + 1).over(Window.partitionBy("review_id").orderBy("from_year"))
    return (last.withColumn("until", following - 1)
            .select("review_id", F.explode(F.sequence("from_year", "until")).alias("year"), "v.book_id", "v.rating", "v.valid_from"))


REVIEWS_AS_OF_SQL = f"""
WITH v AS (
  SELECT {trim_sql('review_id')} AS review_id, {trim_sql('book_id')} AS book_id, rating,
         greatest({written_instant_sql('date_added')}, {written_instant_sql('date_updated')}) AT TIME ZONE 'UTC' AS valid_from
  FROM reviews),
k AS (SELECT * FROM v WHERE review_id <> '' AND valid_from IS NOT NULL),
y AS (SELECT review_id, unnest(range(min(year(valid_from)), (SELECT max(year(valid_from)) + 1 FROM k))) AS year FROM k GROUP BY 1)
SELECT review_id, y.year, book_id, rating, valid_from FROM y JOIN k USING (review_id) WHERE year(valid_from) <= y.year
QUALIFY row_number() OVER (PARTITION BY review_id, y.year
                           ORDER BY valid_from DESC, rating DESC NULLS LAST, book_id DESC NULLS LAST) = 1
"""

USUAL_WEEKS = 8


def rating_bursts(reviews: DataFrame) -> DataFrame:
    """Reviews of each book per week, marking weeks with far more than usual.

    ``usual_reviews`` is the mean over the USUAL_WEEKS weeks before, weeks
    without reviews counting as 0; a book has none in as many weeks from its
    first one on.  A week is a burst when it exceeds that mean by five times
    the square root of the mean plus one.  A review id counts once a week,
    and each of its different ratings once in ``avg_rating``.
    """
    added = reviews.select(trim_ascii("book_id").alias("book_id"), trim_ascii("review_id").alias("review_id"),
                           monday_of(written_day("date_added")).alias("week_start"), "rating")
    weekly = (added.where("book_id <> '' and review_id <> '' and week_start is not null").distinct()
              .groupBy("book_id", "week_start", "review_id")
              .agg(F.count("rating").alias("rated"), exact_sum("rating").alias("total"))
              .groupBy("book_id", "week_start")
              .agg(F.count("*").alias("num_reviews"), F.sum("rated").alias("rated"), F.sum("total").alias("total")))
    by_day = Window.partitionBy("book_id").orderBy(F.unix_date("week_start"))
    before = F.coalesce(F.sum("num_reviews").over(by_day.rangeBetween(-7 * USUAL_WEEKS, -7)), F.lit(0))
    started = F.datediff("week_start", F.min("week_start").over(by_day)) >= 7 * USUAL_WEEKS
    usual = F.col("usual_reviews")
    return (weekly.withColumn("usual_reviews", F.when(started, before / float(USUAL_WEEKS)))
            .select("book_id", "week_start", "num_reviews", round_half_up_2(mean_of("total", "rated")).alias("avg_rating"),
                    "usual_reviews", F.coalesce(F.col("num_reviews") - usual > 5 * F.sqrt(usual + 1), F.lit(False)).alias("is_burst")))


RATING_BURSTS_SQL = f"""
WITH r AS (SELECT DISTINCT {trim_sql('book_id')} AS book_id, {trim_sql('review_id')} AS review_id, rating,
                  date_trunc('week', {written_day_sql('date_added')})::DATE AS week_start FROM reviews),
w AS (SELECT book_id, week_start, count(DISTINCT review_id) AS num_reviews, {round2_sql(mean_sql('rating'))} AS avg_rating
      FROM r WHERE book_id <> '' AND review_id <> '' AND week_start IS NOT NULL GROUP BY 1, 2),
f AS (SELECT book_id, min(week_start) AS first_week FROM w GROUP BY 1),
u AS (SELECT w.*, CASE WHEN week_start >= first_week + 56 THEN
        (SELECT coalesce(sum(p.num_reviews), 0) FROM w p WHERE p.book_id = w.book_id
         AND p.week_start BETWEEN w.week_start - 56 AND w.week_start - 7) / 8.0::DOUBLE END AS usual_reviews
      FROM w JOIN f USING (book_id))
SELECT *, coalesce(num_reviews - usual_reviews > 5 * sqrt(usual_reviews + 1), false) AS is_burst FROM u
"""
