"""Words that set well-rated reviews apart from badly rated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A letter with the letters and combining marks after it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def praise_and_complaint_words(reviews: DataFrame, least_high: int = 4, most_low: int = 2) -> DataFrame:
    """How many high and low reviews hold each word, and how far it leans to praise.

    High reviews are rated ``least_high`` or better, low ones ``most_low``
    or worse; those in between, and those without a text or rating, do not
    count.  A word counts once a review, in lower case.  ``praise_ratio``
    compares the two shares, each smoothed by half a review: above 1 the
    word leans to praise, below 1 to complaint.
    """
    high = F.col("rating") >= least_high
    judged = reviews.where(F.col("review_text").isNotNull() & (high | (F.col("rating") <= most_low)))
    all_high, all_low = judged.agg(F.count_if(high), F.count_if(~high)).first()
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_text", F.lit(WORD), 0), F.lower))
    return (judged.select(F.explode(words).alias("word"), high.alias("high")).groupBy("word")
            .agg(F.count_if("high").alias("high_reviews"), F.count_if(~F.col("high")).alias("low_reviews"))
            .withColumn("praise_ratio", ((F.col("high_reviews") + 0.5) / (all_high + 1.0))
                        / ((F.col("low_reviews") + 0.5) / (all_low + 1.0))))


PRAISE_AND_COMPLAINT_WORDS_SQL = r"""
WITH r AS (SELECT row_number() OVER () AS i, review_text AS t, rating >= 4 AS high FROM reviews
           WHERE review_text IS NOT NULL AND (rating >= 4 OR rating <= 2)),
n AS (SELECT count_if(high) AS h, count_if(NOT high) AS l FROM r),
w AS (SELECT DISTINCT i, high, lower(unnest(regexp_extract_all(t, '\p{L}[\p{L}\p{M}]*'))) AS word FROM r)
SELECT word, count_if(high) AS high_reviews, count_if(NOT high) AS low_reviews,
       ((count_if(high) + 0.5::DOUBLE) / (any_value(h) + 1)) / ((count_if(NOT high) + 0.5::DOUBLE) / (any_value(l) + 1)) AS praise_ratio
FROM w, n GROUP BY word
"""
