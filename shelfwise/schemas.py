"""Declared schemas of the catalog and review exports.

The exports are read schema-on-read: the column list and types below are
applied to every load and never inferred from the data.
"""

from pyspark.sql import types as T

BOOK_COLUMNS = [
    "book_id", "title", "authors", "average_rating", "ratings_count",
    "publication_year", "language_code", "isbn",
]

REVIEW_COLUMNS = [
    "user_id", "book_id", "review_id", "rating", "review_text",
    "date_added", "date_updated", "read_at", "started_at",
    "n_votes", "n_comments",
]

BOOKS_SCHEMA = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("ratings_count", T.LongType()),
    T.StructField("publication_year", T.StringType()),
    T.StructField("language_code", T.StringType()),
    T.StructField("isbn", T.StringType()),
])

REVIEWS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("book_id", T.StringType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("date_added", T.StringType()),
    T.StructField("date_updated", T.StringType()),
    T.StructField("read_at", T.StringType()),
    T.StructField("started_at", T.StringType()),
    T.StructField("n_votes", T.IntegerType()),
    T.StructField("n_comments", T.IntegerType()),
])

# Raw export lines as they are stored or read from text files.
LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

# A line starting with one of these prefixes is a header line, wherever
# it occurs in a file (exports are sometimes concatenated).
BOOK_HEADER_PREFIX = "book_id,title,authors"
REVIEW_HEADER_PREFIX = "user_id,book_id,review_id,rating"

# Full header lines written at the top of each export file.
BOOK_HEADER = ",".join(BOOK_COLUMNS)
REVIEW_HEADER = ",".join(REVIEW_COLUMNS)

# Title given to reviews whose book id is missing from the catalog.
UNKNOWN_TITLE = "UNKNOWN_TITLE"
