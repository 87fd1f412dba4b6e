"""All eight reports on small hand-written exports with every dirty case.

The catalog and review lines below are made up for the test: quoted
commas, doubled quotes, missing and padded years, an unparsable rating,
a duplicated id, a one-field line, orphan reviews and a short line.
"""

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import line_reports, reports
from shelfwise.sources.lines import load_books_lines, load_reviews_lines
from tests.helpers import lines_frame

BOOKS_EDGE = """book_id,title,authors,average_rating,ratings_count,publication_year,language_code,isbn
1,"Alpha (Saga, #1)",A,4.5,1000,1833,eng,0000000001
2,"Say ""Hi"", Bob",B,4.49,5000,1839,eng,
3,Gamma,C,4.8,999,,en-US,
4,Delta,D,4.6,1000,98,,
5,Epsilon,E,bad,2000,2001,eng,
6,Zeta,F,3.0,10, 2001 ,ger,
7,,G,4.0,10,3013,ger,
8,Dup A,H,3.24,10,1900,ita,
8,Dup B,H,3.85,10,1909,ita,
9"""

REVIEWS_EDGE = """user_id,book_id,review_id,rating,review_text,date_added,date_updated,read_at,started_at,n_votes,n_comments
u1,1,r1,5,"Good, ""really"" good",,,,,0,0
u2,1,r2,0,,,,,,0,0
u3,1,r3,,no rating,,,,,0,0
u4,2,r4,x,bad rating,,,,,0,0
u5,7,r5,4,blank title,,,,,0,0
u6,8,r6,3,duplicate book,,,,,0,0
u7,99,r7,2,orphan,,,,,0,0
u8,,r8,5,no book,,,,,0,0
,1,r9,4,no user,,,,,0,0
u10,9,r10,1,short book row,,,,,0,0
u11,1,r11"""


@pytest.fixture(scope="module")
def edge(spark):
    book_lines = lines_frame(spark, BOOKS_EDGE, "books_edge.csv")
    review_lines = lines_frame(spark, REVIEWS_EDGE, "reviews_edge.csv")
    return {
        "book_lines": book_lines,
        "review_lines": review_lines,
        "books": load_books_lines(book_lines),
        "reviews": load_reviews_lines(review_lines),
    }


def rows(df):
    return [list(r) for r in df.collect()]


def test_rating_label_histogram(edge):
    got = rows(line_reports.rating_label_histogram_lines(edge["review_lines"]))
    assert got == [["0", 1], ["1", 1], ["2", 1], ["3", 1], ["4", 2], ["5", 2], ["x", 1]]


def test_avg_rating_by_year(edge):
    got = rows(line_reports.avg_rating_by_year_lines(edge["book_lines"]))
    assert got == [["1833", 4.5, 1], ["1839", 4.49, 1], ["1900", 3.24, 1],
                   ["1909", 3.85, 1], ["2001", 3.0, 1], ["3013", 4.0, 1]]


def test_book_review_stats(edge):
    got = rows(line_reports.book_review_stats_lines(edge["book_lines"], edge["review_lines"]))
    assert got == [["1", "Alpha (Saga, #1)", 3, 3.0], ["7", "", 1, 4.0],
                   ["8", "Dup B", 1, 3.0], ["9", "UNKNOWN_TITLE", 1, 1.0],
                   ["99", "UNKNOWN_TITLE", 1, 2.0]]


def test_books_by_language(edge):
    got = rows(reports.books_by_language(edge["books"]))
    assert got == [["eng", 3, 4.5], ["ger", 2, 3.5], ["ita", 2, 3.55], ["en-US", 1, 4.8]]


def test_popular_highly_rated_books(edge):
    got = rows(reports.popular_highly_rated_books(edge["books"]))
    assert got == [["1", "Alpha (Saga, #1)", 4.5, 1000], ["4", "Delta", 4.6, 1000]]


def test_rating_histogram(edge):
    got = rows(reports.rating_histogram(edge["reviews"]))
    assert got == [[None, 3], [0, 1], [1, 1], [2, 1], [3, 1], [4, 1], [5, 2]]


def test_top_reviewed_books_with_min_one(edge):
    got = rows(reports.top_reviewed_books(edge["books"], edge["reviews"], min_reviews=1))
    assert got == [["7", None, 1, 4.0], ["1", "Alpha (Saga, #1)", 5, 3.0],
                   ["8", "Dup B", 2, 3.0], ["9", None, 1, 1.0],
                   ["2", 'Say "Hi", Bob', 1, None]]


def test_top_reviewed_books_default_threshold_is_empty(edge):
    assert reports.top_reviewed_books(edge["books"], edge["reviews"]).count() == 0


def test_avg_rating_by_decade(edge):
    got = rows(reports.avg_rating_by_decade(edge["books"]))
    assert got == [[1830, 2, 4.5], [1900, 2, 3.55], [2000, 1, None], [3010, 1, 4.0]]


def test_typed_load_keeps_rows_with_bad_values(edge):
    books = edge["books"]
    assert books.count() == 10
    bad = books.where(F.col("book_id") == "5").first()
    assert bad["average_rating"] is None and bad["ratings_count"] == 2000
    short = books.where(F.col("book_id") == "9").first()
    assert short["title"] is None and short["average_rating"] is None
    assert books.where(F.col("book_id") == "6").first()["publication_year"] == " 2001 "


def test_rejected_lines_are_counted_by_reason(edge):
    got = {(r["table"], r["reason"]): r["num_lines"]
           for r in line_reports.rejected_line_counts(edge["book_lines"],
                                                      edge["review_lines"]).collect()}
    assert got == {("book_lines", "header"): 1, ("book_lines", "few_fields"): 1,
                   ("book_lines", "bad_year"): 2, ("book_lines", "bad_rating"): 1,
                   ("review_lines", "header"): 1, ("review_lines", "few_fields"): 1,
                   ("review_lines", "blank_rating"): 1}
