"""Reports on readers: whom authors reach, how long readers stay, what they read in a year and of a series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import exact_sum, mean_of, round_half_up_2, trim_ascii
from shelfwise.functions.dates import written_day
from shelfwise.operators.catalog import ONE_TITLE_PER_BOOK_SQL, one_title_per_book
from shelfwise.operators.lookups import lookup_by_key
from shelfwise.schemas import UNKNOWN_TITLE
from shelfwise.sqltext import mean_sql, round2_sql, trim_sql, written_day_sql


def author_readership(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Books, reviews, distinct readers and mean review rating of every catalogued author.

    ``authors`` holds names between commas; each of them has the whole
    book, however many catalog rows name them.  Reviews count once each,
    readers (trimmed, not blank) once per author.  Authors without reviews
    stay with zeros and no mean.

    Reviews are summed per book and reader before they meet the authors,
    so the join and the distinct count work on far fewer rows than there
    are reviews.
    """
    written = (books.select(trim_ascii("book_id").alias("book_id"), F.explode(F.split("authors", ",")).alias("author"))
               .select("book_id", trim_ascii("author").alias("author"))
               .where("book_id <> '' and author <> ''").distinct())
    read = (reviews.select(trim_ascii("book_id").alias("book_id"), trim_ascii("user_id").alias("user_id"), "rating")
            .where("book_id <> ''").withColumn("user_id", F.when(F.col("user_id") != "", F.col("user_id")))
            .groupBy("book_id", "user_id")
            .agg(F.count("*").alias("reviews"), F.count("rating").alias("rated"), exact_sum("rating").alias("total")))
    reached = (written.join(read, "book_id").groupBy("author", "user_id")
               .agg(*(F.sum(c).alias(c) for c in ("reviews", "rated", "total")))
               .groupBy("author")
               .agg(F.count("user_id").alias("num_readers"), *(F.sum(c).alias(c) for c in ("reviews", "rated", "total"))))
    return (written.groupBy("author").agg(F.count("*").alias("num_books")).join(reached, "author", "left")
            .select("author", "num_books", F.coalesce("reviews", F.lit(0)).alias("num_reviews"),
                    F.coalesce("num_readers", F.lit(0)).alias("num_readers"),
                    round_half_up_2(mean_of("total", "rated")).alias("avg_review_rating")))


AUTHOR_READERSHIP_SQL = f"""
WITH n AS (SELECT {trim_sql('book_id')} AS b, unnest(string_split(authors, ',')) AS a FROM books),
w AS (SELECT DISTINCT b, {trim_sql('a')} AS author FROM n WHERE b <> ''),
r AS (SELECT {trim_sql('book_id')} AS b, nullif({trim_sql('user_id')}, '') AS u, rating FROM reviews)
SELECT author, count(DISTINCT w.b) AS num_books, count(r.b) AS num_reviews, count(DISTINCT u) AS num_readers,
       {round2_sql(mean_sql('rating'))} AS avg_review_rating
FROM w LEFT JOIN r ON w.b = r.b WHERE author <> '' GROUP BY author
"""


def reader_retention(reviews: DataFrame) -> DataFrame:
    """How many readers review again in the months after their first one, per first month.

    Returns ``first_month``, ``months_later`` (from 0), ``active_readers``
    and ``retained_share`` of all readers with that first month.  Months are
    those written in ``date_added``; reviews without a reader or a real date
    do not count.
    """
    day = written_day("date_added")
    months = (reviews.select(trim_ascii("user_id").alias("user_id"), (F.year(day) * 12 + F.month(day) - 1).alias("month"))
              .where("user_id <> '' and month is not null")
              # A reader has at most one entry for each month of the calendar.
              .groupBy("user_id").agg(F.collect_set("month").alias("months")))
    active = (months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).alias("months_later"))
              .agg(F.count("*").alias("active_readers")))
    joined = F.first("active_readers").over(Window.partitionBy("first").orderBy("months_later"))
    return active.select(
        F.expr("make_date(cast(first div 12 as int), cast(first % 12 + 1 as int), 1)").alias("first_month"),
        F.col("months_later").cast("int").alias("months_later"), "active_readers",
        (F.col("active_readers") / joined).alias("retained_share"))


READER_RETENTION_SQL = f"""
WITH r AS (SELECT DISTINCT {trim_sql('user_id')} AS u, date_trunc('month', {written_day_sql('date_added')})::DATE AS m FROM reviews),
f AS (SELECT u, m, min(m) OVER (PARTITION BY u) AS first_month FROM r WHERE u <> '' AND m IS NOT NULL),
n AS (SELECT first_month, count(DISTINCT u) AS n FROM f GROUP BY 1)
SELECT first_month, date_diff('month', first_month, m) AS months_later, count(*) AS active_readers,
       count(*) / any_value(n)::DOUBLE AS retained_share
FROM f JOIN n USING (first_month) GROUP BY 1, 2
"""


def reader_year_in_books(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """What each reader read in each year, by ``read_at`` as written, and how they compare with others.

    Returns ``books_read``, the mean of the reader's best rating of each
    book, the best rated book (equal ones by id) with its catalog title, and
    ``ahead_of``: the share of that year's readers who read fewer books.
    """
    read = (reviews.select(trim_ascii("user_id").alias("user_id"), trim_ascii("book_id").alias("book_id"),
                           F.year(written_day("read_at")).alias("year"), "rating")
            .where("user_id <> '' and book_id <> '' and year is not null")
            .groupBy("user_id", "year", "book_id").agg(F.max("rating").alias("rating")))
    years = (read.groupBy("user_id", "year")
             .agg(F.count("*").alias("books_read"), F.count("rating").alias("rated"), exact_sum("rating").alias("total"),
                  F.min(F.when(F.col("rating").isNotNull(), F.struct((-F.col("rating")).alias("order"), "book_id"))).alias("best"))
             .withColumn("favourite_book_id", F.col("best.book_id")))
    # One row for each number of books that someone read in a year.
    sizes = years.groupBy("year", "books_read").agg(F.count("*").alias("readers"))
    by_year = Window.partitionBy("year")
    fewer = F.coalesce(F.sum("readers").over(by_year.orderBy("books_read").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = sizes.select("year", "books_read", (fewer / F.sum("readers").over(by_year)).alias("ahead_of"))
    titles = one_title_per_book(books).select(F.col("book_id").alias("favourite_book_id"), "title")
    return (lookup_by_key(years.join(places, ["year", "books_read"]), titles, "favourite_book_id")
            .select("user_id", "year", "books_read", round_half_up_2(mean_of("total", "rated")).alias("avg_rating"), "favourite_book_id",
                    F.when(F.col("favourite_book_id").isNotNull(), F.coalesce("title", F.lit(UNKNOWN_TITLE))).alias("favourite_title"),
                    "ahead_of"))


READER_YEAR_IN_BOOKS_SQL = f"""
WITH t AS ({ONE_TITLE_PER_BOOK_SQL}),
r AS (SELECT {trim_sql('user_id')} AS user_id, year({written_day_sql('read_at')}) AS year, {trim_sql('book_id')} AS b, max(rating) AS rating
      FROM reviews GROUP BY 1, 2, 3),
y AS (SELECT user_id, year, count(*) AS books_read, {round2_sql(mean_sql('rating'))} AS avg_rating,
             first(b ORDER BY rating DESC, b) FILTER (rating IS NOT NULL) AS favourite
      FROM r WHERE user_id <> '' AND b <> '' AND year IS NOT NULL GROUP BY 1, 2)
SELECT user_id, year, books_read, avg_rating, favourite, CASE WHEN favourite IS NOT NULL THEN coalesce(title, '{UNKNOWN_TITLE}') END,
       (rank() OVER (PARTITION BY year ORDER BY books_read) - 1) / count(*) OVER (PARTITION BY year)::DOUBLE AS ahead_of
FROM y LEFT JOIN t ON t.book_id = favourite
"""


def series_volumes(books: DataFrame) -> DataFrame:
    """``(series, volume, book_id)`` as catalog titles name them, like ``(Quill Harbour, #1; Lamp Street #12)`` at their end."""
    named = F.regexp_extract(trim_ascii("title"), r"(?s)\(([^(]*)\)\z", 1)
    part, pattern = trim_ascii("part"), r"(?s)\A(.*)#([0-9]{1,9})\z"
    series = F.regexp_replace(trim_ascii(F.regexp_extract(part, pattern, 1)), r",\z", "")
    return (books.select(trim_ascii("book_id").alias("book_id"), F.explode(F.split(named, ";")).alias("part"))
            .where((F.col("book_id") != "") & part.rlike(pattern))
            .select(F.lower(trim_ascii(series)).alias("series"), F.regexp_extract(part, pattern, 2).cast("int").alias("volume"), "book_id")
            .where("series <> ''").distinct())


def series_read_through(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Books and readers of every volume of a series, and how many readers also read the next volume there is.

    ``num_continued`` is NULL for the last volume.  A reader's volumes are
    looked at in order, so nobody's reading is joined with itself.
    """
    held = series_volumes(books)
    volumes = (held.groupBy("series", "volume").agg(F.count("*").alias("num_books"))
               .withColumn("next", F.lead("volume").over(Window.partitionBy("series").orderBy("volume"))))
    read = (reviews.select(trim_ascii("user_id").alias("user_id"), trim_ascii("book_id").alias("book_id"))
            .where("user_id <> '' and book_id <> ''").distinct())
    following = F.lead("volume").over(Window.partitionBy("series", "user_id").orderBy("volume"))
    readers = (read.join(held, "book_id").select("series", "volume", "user_id").distinct().withColumn("following", following)
               .groupBy("series", "volume", "following").agg(F.count("*").alias("readers")))
    return (volumes.join(readers, ["series", "volume"], "left").groupBy("series", "volume", "num_books", "next")
            .agg(F.coalesce(F.sum("readers"), F.lit(0)).alias("num_readers"),
                 F.coalesce(F.sum(F.when(F.col("following") == F.col("next"), F.col("readers"))), F.lit(0)).alias("continued"))
            .select("series", "volume", "num_books", "num_readers", F.when(F.col("next").isNotNull(), F.col("continued")).alias("num_continued")))


SERIES_READ_THROUGH_SQL = rf"""
WITH p AS (SELECT {trim_sql('book_id')} AS b,
                  unnest(string_split(regexp_extract({trim_sql('title')}, '\(([^(]*)\)$', 1), ';')) AS part FROM books),
q AS (SELECT b, {trim_sql('part')} AS part FROM p WHERE b <> ''),
v AS (SELECT DISTINCT b, CAST(regexp_extract(part, '#([0-9]{{1,9}})$', 1) AS INTEGER) AS volume,
             lower({trim_sql("regexp_replace(" + trim_sql("regexp_replace(part, '#[0-9]*$', '')") + ", ',$', '')")}) AS series
      FROM q WHERE regexp_matches(part, '#[0-9]{{1,9}}$')),
s AS (SELECT series, volume, count(*) AS num_books, lead(volume) OVER (PARTITION BY series ORDER BY volume) AS next
      FROM v WHERE series <> '' GROUP BY 1, 2),
r AS (SELECT DISTINCT series, volume, {trim_sql('user_id')} AS u FROM v JOIN reviews ON {trim_sql('reviews.book_id')} = b)
SELECT s.series, s.volume, num_books, count(r.u) AS num_readers, CASE WHEN next IS NOT NULL THEN count(n.u) END AS num_continued
FROM s LEFT JOIN r ON r.series = s.series AND r.volume = s.volume AND r.u <> ''
LEFT JOIN r n ON n.series = s.series AND n.volume = s.next AND n.u = r.u
GROUP BY s.series, s.volume, num_books, next
"""
