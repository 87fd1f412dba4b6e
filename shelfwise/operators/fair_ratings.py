"""Book ratings freed from the generosity or harshness of their readers.

A rating is taken as the mean of all ratings plus an offset of its reader
plus an offset of its book.  The offsets are the ones that leave the least
squared error, where every squared offset counts as PRIOR_RATINGS more
errors; so a book with few readers stays near the mean.

With the readers' offsets written in terms of the books', a linear system
with one unknown per book remains.  Conjugate gradients solve it: every step
passes over the ratings once, as two joins and two sums, and the driver sees
only a few totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import trim_ascii
from shelfwise.operators.lookups import lookup_by_key
from shelfwise.session import staged

PRIOR_RATINGS = 5
# No book's offset is further than this from the exact solution, rounding aside.
LARGEST_ERROR = 1e-10


def _through_readers(values: DataFrame) -> DataFrame:
    """Per book, the sum over its readers of their summed ``value`` divided by their ratings and the prior."""
    readers = values.groupBy("user_id").agg((F.sum("value") / (F.count("*") + PRIOR_RATINGS)).alias("share"))
    return (lookup_by_key(values.select("user_id", "book_id"), readers, "user_id", "inner")
            .groupBy("book_id").agg(F.sum("share").alias("shared")))


def _totals(books: DataFrame, **products) -> dict[str, float]:
    return books.agg(*(F.sum(c).alias(name) for name, c in products.items())).first().asDict()


def fair_book_ratings(reviews: DataFrame) -> DataFrame:
    """Each book's readers, mean rating, and ``fair_rating``: what an average reader would give it.

    Repeated ratings of a book by one reader count as their mean.  Reviews
    without a reader, book or rating are left out; without any others the
    result is empty.  A fair rating is not held to the scale of the stars.
    """
    pairs = staged(reviews.select(trim_ascii("user_id").alias("user_id"), trim_ascii("book_id").alias("book_id"), "rating")
                   .where("user_id <> '' and book_id <> '' and rating is not null")
                   .groupBy("user_id", "book_id").agg(F.avg("rating").alias("rating")), "rated-pairs")
    mean = F.lit(pairs.agg(F.avg("rating")).first()[0])
    size, weight = F.col("num_readers"), F.col("num_readers") + PRIOR_RATINGS

    # ``rest`` is what the offsets found so far leave unexplained, ``move`` the direction of the next change.
    books = pairs.groupBy("book_id").agg(F.count("*").alias("num_readers"), F.avg("rating").alias("avg_rating"))
    above = _through_readers(pairs.withColumn("value", F.col("rating") - mean))
    rest = size * (F.col("avg_rating") - mean) - F.col("shared")
    books = staged(books.join(above, "book_id").select("book_id", "num_readers", "avg_rating", F.lit(0.0).alias("offset"),
                                                       rest.alias("rest"), (rest / weight).alias("move")), "book-offsets")
    squares = {"left": F.col("rest") ** 2, "weighted": F.col("rest") ** 2 / weight}
    now = _totals(books, **squares)
    # The system's least eigenvalue is at least the prior, which bounds the error by what is left.
    while (now["left"] or 0.0) ** 0.5 > LARGEST_ERROR * PRIOR_RATINGS:
        moved = _through_readers(pairs.join(books.select("book_id", F.col("move").alias("value")), "book_id"))
        books = staged(books.join(moved, "book_id").withColumn("effect", weight * F.col("move") - F.col("shared"))
                       .drop("shared"), "book-offsets")
        step = now["weighted"] / _totals(books, curve=F.col("move") * F.col("effect"))["curve"]
        books = books.withColumns({"offset": F.col("offset") + step * F.col("move"),
                                   "rest": F.col("rest") - step * F.col("effect")}).drop("effect")
        before, now = now, _totals(books, **squares)
        books = books.withColumn("move", F.col("rest") / weight + now["weighted"] / before["weighted"] * F.col("move"))
    return books.select("book_id", "num_readers", "avg_rating", (mean + F.col("offset")).alias("fair_rating"))
