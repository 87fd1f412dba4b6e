"""Predicting how a reader will rate a book.

A rating is predicted as the mean of all ratings plus an offset of the
book (good or bad), an offset of the reader (generous or harsh), and the
product of a few factors of either, which stand for taste.  The offsets
are means of what is left to explain, drawn towards zero where there are
few ratings; the factors are fitted to the rest by alternating least
squares.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import trim_ascii
from shelfwise.functions.dates import written_day
from shelfwise.session import checkpoint_root, staged

# An offset or factor counts fully only with many more ratings than this.
PRIOR_RATINGS = 20
FACTORS, ROUNDS, REGULARISATION = 8, 8, 0.5
LOWEST, HIGHEST = 0.0, 5.0


@dataclass(frozen=True)
class RatingModel:
    """``mean`` of all ratings, ``readers`` and ``books`` with ``id``, ``offset`` and ``factors`` (NULL without)."""
    mean: float
    readers: DataFrame
    books: DataFrame

    def save(self, folder: str) -> None:
        """Write the model as tables into a new folder."""
        self.readers.write.parquet(f"{folder}/readers")
        self.books.write.parquet(f"{folder}/books")
        self.readers.sparkSession.createDataFrame([(self.mean,)], "mean double").write.parquet(f"{folder}/mean")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with ``predicted_rating`` for ``user_id`` and ``book_id``; unknown ones add nothing."""
        named = [t.select(F.col("id").alias(key), F.col("offset").alias(f"_{key}_offset"), F.col("factors").alias(f"_{key}_factors"))
                 for t, key in ((self.readers, "user_id"), (self.books, "book_id"))]
        joined = pairs.join(named[0], "user_id", "left").join(named[1], "book_id", "left")
        taste = F.aggregate(F.zip_with("_user_id_factors", "_book_id_factors", lambda x, y: (x * y).cast("double")),
                            F.lit(0.0), lambda total, x: total + x)
        parts = [F.coalesce(c, F.lit(0.0)) for c in (F.col("_user_id_offset"), F.col("_book_id_offset"), taste)]
        rating = F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), F.lit(self.mean) + parts[0] + parts[1] + parts[2]))
        return joined.select(*pairs.columns, rating.alias("predicted_rating"))


def load_rating_model(spark: SparkSession, folder: str) -> RatingModel:
    """A model that was saved in ``folder``."""
    return RatingModel(spark.read.parquet(f"{folder}/mean").first()["mean"],
                       spark.read.parquet(f"{folder}/readers"), spark.read.parquet(f"{folder}/books"))


def dated_ratings(reviews: DataFrame) -> DataFrame:
    """``(user_id, book_id, rating, year)`` of reviews with a reader, a book, a rating and a real date, ids trimmed."""
    return (reviews.select(trim_ascii("user_id").alias("user_id"), trim_ascii("book_id").alias("book_id"),
                           F.col("rating").cast("double").alias("rating"), F.year(written_day("date_added")).alias("year"))
            .where("user_id <> '' and book_id <> '' and rating is not null and year is not null"))


def _offsets(ratings: DataFrame, key: str, left: str) -> DataFrame:
    return ratings.groupBy(key).agg((F.sum(left) / (F.count("*") + PRIOR_RATINGS)).alias(f"{key}_offset"))


def _numbered(offsets: DataFrame, key: str) -> DataFrame:
    """The rows with consecutive numbers from 0, as the fit needs whole numbers below 2**31 for ids.

    Rows keep their place within a task; only the tasks' row counts reach the driver.
    """
    placed = staged(offsets.withColumn("place", F.monotonically_increasing_id()), f"numbered-{key}")
    task = F.shiftright("place", 33)
    before, total = [], 0
    for number, size in sorted(placed.groupBy(task).count().collect()):
        before.append((number, total))
        total += size
    starts = offsets.sparkSession.createDataFrame(before, "task long, start long")
    return (placed.join(F.broadcast(starts), task == F.col("task"))
            .select(key, f"{key}_offset", (F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)).cast("int").alias(f"{key}_number")))


def fit_rating_model(ratings: DataFrame) -> RatingModel:
    """Fit on ``ratings(user_id, book_id, rating)``; repeated ratings of a pair count as their mean."""
    spark = ratings.sparkSession
    checkpoint_root(spark)
    pairs = staged(ratings.groupBy("user_id", "book_id").agg(F.avg("rating").alias("rating")), "rated-pairs")
    mean = pairs.agg(F.avg("rating")).first()[0]
    if mean is None:
        none = spark.createDataFrame([], "id string, offset double, factors array<float>")
        return RatingModel((LOWEST + HIGHEST) / 2, none, none)
    books = _numbered(_offsets(pairs.withColumn("left", F.col("rating") - mean), "book_id", "left"), "book_id")
    rest = pairs.join(books, "book_id").withColumn("left", F.col("rating") - mean - F.col("book_id_offset"))
    readers = _numbered(_offsets(rest, "user_id", "left"), "user_id")
    rest = rest.join(readers, "user_id").select("user_id_number", "book_id_number",
                                                (F.col("left") - F.col("user_id_offset")).cast("float").alias("left"))
    fitted = ALS(rank=FACTORS, maxIter=ROUNDS, regParam=REGULARISATION, seed=42, userCol="user_id_number",
                 itemCol="book_id_number", ratingCol="left").fit(staged(rest, "unexplained-ratings"))
    known = [offsets.join(factors.withColumnRenamed("id", f"{key}_number"), f"{key}_number", "left")
             .select(F.col(key).alias("id"), F.col(f"{key}_offset").alias("offset"), F.col("features").alias("factors"))
             for offsets, factors, key in ((readers, fitted.userFactors, "user_id"), (books, fitted.itemFactors, "book_id"))]
    return RatingModel(mean, *known)


def prediction_errors(predicted: DataFrame, mean: float) -> DataFrame:
    """One row: root mean squared errors of ``predicted_rating`` and of always predicting ``mean``."""
    return predicted.agg(*(F.sqrt(F.avg((F.col("actual_rating") - guess) ** 2)).alias(name) for name, guess in (
        ("model_error", F.col("predicted_rating")), ("mean_error", F.lit(mean)))))


def train_and_test(reviews: DataFrame, folder: str) -> DataFrame:
    """Fit on all but the newest year, save the model in a new folder, and predict the newest year's ratings.

    Returns one row per reader and book of that year with the
    ``actual_rating`` (the mean of repeated ones) and the
    ``predicted_rating``.  The errors of the model and of always predicting
    the training mean are printed and kept in the folder's ``test_error``.
    """
    ratings = staged(dated_ratings(reviews), "dated-ratings")
    newest = ratings.agg(F.max("year")).first()[0] or 0
    fit_rating_model(ratings.where(F.col("year") < newest)).save(folder)
    model = load_rating_model(reviews.sparkSession, folder)
    actual = ratings.where(F.col("year") == newest).groupBy("user_id", "book_id").agg(F.avg("rating").alias("actual_rating"))
    predicted = staged(model.predict(actual), "predicted-ratings")
    errors = prediction_errors(predicted, model.mean)
    errors.write.parquet(f"{folder}/test_error")
    print("root mean squared test error: {model_error}, of the training mean: {mean_error}".format(**errors.first().asDict()))
    return predicted.select("user_id", "book_id", "actual_rating", "predicted_rating")
