"""Reader activity: how reviews spread over users.

A few readers write many reviews; when one of them holds a large share,
the rating reports partly describe that reader's taste.  This profile
shows each reader's weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import exact_sum, mean_of, round_shortest_3, trim_ascii
from shelfwise.sqltext import mean_sql, round3_sql, trim_sql


def user_review_activity(reviews: DataFrame) -> DataFrame:
    """Per user id: reviews, rated reviews, mean rating and share of all.

    Rows without a user id (NULL or blank) are left out, of the counts
    and of the total the shares refer to.  Ids are taken as stored.  The
    mean has three decimals.  Ordered by reviews, most first, then id.

    Per-user counts are aggregated partially in every task, so a reader
    with a very large share never gathers in one place; the total is a
    single number computed first and used as a literal.
    """
    with_user = reviews.where(trim_ascii("user_id") != F.lit(""))
    total = with_user.count()
    per_user = (with_user.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("num_reviews"),
                     F.count("rating").alias("num_rated"),
                     exact_sum("rating").alias("_sum")))
    return (per_user.select(
                "user_id", "num_reviews", "num_rated",
                round_shortest_3(mean_of("_sum", "num_rated")).alias("avg_rating"),
                (F.col("num_reviews") / F.lit(float(max(total, 1)))).alias("share"))
            .orderBy(F.desc("num_reviews"), F.asc("user_id")))


USER_REVIEW_ACTIVITY_SQL = f"""
WITH u AS (SELECT * FROM reviews WHERE {trim_sql('user_id')} <> ''),
t AS (SELECT count(*) AS total FROM u)
SELECT user_id, count(*) AS num_reviews, count(rating) AS num_rated,
       {round3_sql(mean_sql('rating'))} AS avg_rating,
       count(*) / (SELECT greatest(total, 1) FROM t)::DOUBLE AS share
FROM u GROUP BY user_id ORDER BY num_reviews DESC, user_id
"""
