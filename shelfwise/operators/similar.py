"""Books that share their fans.

A reader is a fan of a book they rated well at least once.  Two books are
as similar as the share of their fans that they have in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import trim_ascii
from shelfwise.session import staged
from shelfwise.sqltext import trim_sql

LEAST_RATING = 4
LEAST_COMMON = 2
NEIGHBOURS = 10
# Books of one reader that are paired within one join key.
BLOCK_BOOKS = 512


def book_fans(reviews: DataFrame) -> DataFrame:
    """``(user_id, book_id)`` of every reader and book they are a fan of, each pair once, ids trimmed."""
    return (reviews.where(F.col("rating") >= LEAST_RATING)
            .select(trim_ascii("user_id").alias("user_id"), trim_ascii("book_id").alias("book_id"))
            .where("user_id <> '' and book_id <> ''").distinct())


def common_fans(fans: DataFrame, block_books: int = BLOCK_BOOKS) -> DataFrame:
    """``(a, b, fans_a, fans_b, common_fans)`` of all pairs ``a < b`` with LEAST_COMMON fans in common or more.

    Pairs come from readers with several books.  Books with too few fans
    can't reach the least number in common and are left out first, which
    spares most pairs of very active readers.  What is left of such a
    reader is dealt into blocks of about ``block_books`` books, and each
    two blocks meet under a key of their own: the pairs of one reader are
    made by many tasks.
    """
    sizes = fans.groupBy("book_id").agg(F.count("*").alias("fans")).where(F.col("fans") >= LEAST_COMMON)
    held = staged(fans.join(sizes, "book_id"), "fans-of-shared-books")
    readers = (held.groupBy("user_id").agg(F.count("*").alias("books")).where("books > 1")
               .select("user_id", F.ceil(F.col("books") / block_books).cast("int").alias("blocks")))
    dealt = held.join(readers, "user_id").withColumn("block", F.expr("cast(pmod(xxhash64(book_id), blocks) as int)"))
    left = dealt.select("user_id", F.col("block").alias("i"), F.explode(F.expr("sequence(block, blocks - 1)")).alias("j"),
                        F.col("book_id").alias("a"), F.col("fans").alias("fans_a"))
    right = dealt.select("user_id", F.explode(F.expr("sequence(0, block)")).alias("i"), F.col("block").alias("j"),
                         F.col("book_id").alias("b"), F.col("fans").alias("fans_b"))
    # Different blocks meet once, in either order of the ids; books of one block meet twice.
    met = left.join(right, ["user_id", "i", "j"]).where("i < j or a < b")
    swapped = F.col("a") > F.col("b")
    pairs = met.select(*(F.when(swapped, F.col(y)).otherwise(F.col(x)).alias(x) for x, y in (
        ("a", "b"), ("b", "a"), ("fans_a", "fans_b"), ("fans_b", "fans_a"))))
    return (pairs.groupBy("a", "b", "fans_a", "fans_b").agg(F.count("*").alias("common_fans"))
            .where(F.col("common_fans") >= LEAST_COMMON))


def similar_books(reviews: DataFrame, neighbours: int = NEIGHBOURS, block_books: int = BLOCK_BOOKS) -> DataFrame:
    """For each book the ``neighbours`` books that share most of its fans.

    Returns ``book_id``, ``position`` (from 1), ``similar_book_id``,
    ``common_fans`` and ``similarity``, the common fans' share of the fans of
    either book.  Equal similarities go by common fans, most first, then by
    id.  Reviews with a blank or missing reader or book do not count, and
    repeated reviews change nothing.
    """
    pairs = common_fans(staged(book_fans(reviews), "book-fans"), block_books).withColumn(
        "similarity", F.col("common_fans") / (F.col("fans_a") + F.col("fans_b") - F.col("common_fans")))
    both = F.array(*(F.struct(F.col(x).alias("book_id"), F.col(y).alias("similar_book_id")) for x, y in (("a", "b"), ("b", "a"))))
    best = Window.partitionBy("book_id").orderBy(F.desc("similarity"), F.desc("common_fans"), "similar_book_id")
    return (pairs.select(F.inline(both), "common_fans", "similarity")
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= neighbours)
            .select("book_id", "position", "similar_book_id", "common_fans", "similarity"))


SIMILAR_BOOKS_SQL = f"""
WITH fans AS (
  SELECT DISTINCT {trim_sql('user_id')} AS u, {trim_sql('book_id')} AS b FROM reviews WHERE rating >= 4),
f AS (SELECT * FROM fans WHERE u <> '' AND b <> ''),
n AS (SELECT b, count(*) AS n FROM f GROUP BY b),
p AS (SELECT x.b AS book_id, y.b AS similar_book_id, count(*) AS common_fans
      FROM f x JOIN f y ON x.u = y.u AND x.b <> y.b GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT p.*, common_fans / (k.n + m.n - common_fans)::DOUBLE AS similarity
      FROM p JOIN n k ON k.b = book_id JOIN n m ON m.b = similar_book_id)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY similarity DESC, common_fans DESC, similar_book_id) AS position,
       similar_book_id, common_fans, similarity
FROM s QUALIFY position <= 10
"""


def book_recommendations(reviews: DataFrame, most: int = 10) -> DataFrame:
    """For every reader up to ``most`` books they have not reviewed, by likeness to the books they are a fan of.

    Returns ``user_id``, ``position``, ``book_id``, ``score`` (the summed
    similarity of the liked books that list the candidate, to nine
    decimals) and ``because_of``, the liked book most similar to it.
    """
    fans = staged(book_fans(reviews), "book-fans")
    near = staged(similar_books(reviews), "similar-books").select("book_id", "similar_book_id", "similarity")
    seen = (reviews.select(trim_ascii("user_id").alias("user_id"), trim_ascii("book_id").alias("book_id"))
            .where("user_id <> '' and book_id <> ''").distinct())
    # Decimals make the sum exact, whatever the order of the rows.
    scored = (fans.join(near, "book_id").groupBy("user_id", "similar_book_id")
              .agg(F.round(F.sum(F.col("similarity").cast("decimal(28,18)")), 9).cast("double").alias("score"),
                   F.min(F.struct((-F.col("similarity")).alias("order"), "book_id"))["book_id"].alias("because_of"))
              .withColumnRenamed("similar_book_id", "book_id"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "book_id")
    return (scored.join(seen, ["user_id", "book_id"], "left_anti")
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= most)
            .select("user_id", "position", "book_id", "score", "because_of"))


BOOK_RECOMMENDATIONS_SQL = f"""
WITH s AS ({SIMILAR_BOOKS_SQL}),
r AS (SELECT DISTINCT {trim_sql('user_id')} AS u, {trim_sql('book_id')} AS b, coalesce(rating >= 4, false) AS liked FROM reviews),
c AS (SELECT u AS user_id, similar_book_id AS book_id,
             CAST(round(sum(CAST(similarity AS DECIMAL(28,18))), 9) AS DOUBLE) AS score,
             first(r.b ORDER BY similarity DESC, r.b) AS because_of
      FROM r JOIN s ON s.book_id = r.b WHERE liked AND u <> '' GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id) AS position, book_id, score, because_of
FROM c WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.u = c.user_id AND r.b = c.book_id)
QUALIFY position <= 10
"""
