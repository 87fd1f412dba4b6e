"""Reports on readers and on reviews over time, on reviews made up for the tests."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from shelfwise.operators import history, readers, similar, words
from shelfwise.schemas import REVIEWS_SCHEMA


def reviews_frame(spark, rows):
    """Reviews from dictionaries; columns that a row lacks are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in REVIEWS_SCHEMA.names) for r in rows], REVIEWS_SCHEMA)


def written(day, zone="+0000", time="12:00:00"):
    return f"{day:%a %b %d} {time} {zone} {day:%Y}"


@pytest.mark.parametrize("block_books", [3, 512])
def test_similar_books_with_a_very_active_reader(spark, block_books):
    rng = random.Random(1)
    likes = {(f"r{rng.randrange(12)}", f"b{rng.randrange(40)}") for _ in range(150)} | {("all", f"b{i}") for i in range(40)}
    fans = defaultdict(set)
    for user, book in likes:
        fans[book].add(user)
    want = {}
    for a in fans:
        near = [(-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), -len(fans[a] & fans[b]), b) for b in fans if b != a]
        for position, (share, common, b) in enumerate(sorted(n for n in near if n[1] <= -2)[:10], 1):
            want[a, position] = (b, -common, pytest.approx(-share))
    rows = [dict(user_id=f" {u}", book_id=f"{b}\t", rating=rng.choice([4, 5])) for u, b in likes] * 2
    rows += [dict(user_id=u, book_id="disliked", rating=3) for u in ("all", "r1", "r2")]
    found = similar.similar_books(reviews_frame(spark, rows), block_books=block_books).collect()
    assert {(r.book_id, r.position): tuple(r)[2:] for r in found} == want


def test_recommendations_leave_out_reviewed_books(spark):
    rows = [dict(user_id=u, book_id=b, rating=5) for u in ("x", "y") for b in ("1", "2", "3")]
    rows += [dict(user_id="z", book_id="1", rating=4), dict(user_id="z", book_id="2", rating=None)]
    found = [tuple(r) for r in similar.book_recommendations(reviews_frame(spark, rows)).collect()]
    assert found == [("z", 1, "3", round(2 / 3, 9), "1")]


def test_co_authors_and_repeated_catalog_rows_multiply_nothing(spark):
    books = spark.createDataFrame([("1", "Ann, Bo"), (" 1", "Ann"), ("2", "Ann,, Ann"), ("3", "Cy"), (None, "Di"), ("4", None)],
                                  "book_id string, authors string")
    rows = [dict(user_id="u", book_id="1", rating=5)] * 2 + [dict(user_id="u", book_id="2", rating=4), dict(user_id=" ", book_id="2"),
                                                            dict(user_id="v", book_id="9", rating=1)]
    found = {r[0]: tuple(r)[1:] for r in readers.author_readership(books, reviews_frame(spark, rows)).collect()}
    assert found == {"Ann": (2, 4, 1, 4.67), "Bo": (1, 2, 1, 5.0), "Cy": (1, 0, 0, None)}


def test_months_are_those_written(spark):
    rows = [dict(user_id="a", date_added=written(date(2010, 1, 31), "-0800", "23:30:00")),
            dict(user_id="a", date_added=written(date(2010, 3, 1), "+1200", "00:30:00")),
            dict(user_id="b", date_added=written(date(2010, 1, 5))), dict(user_id="b", date_added="Tue Feb 30 11:00:00 -0800 2010"),
            dict(user_id=" ", date_added=written(date(2010, 1, 5))), dict(user_id="c", date_added="Nov 17 11:37:35 -0800 2009")]
    found = sorted(tuple(r) for r in readers.reader_retention(reviews_frame(spark, rows)).collect())
    assert found == [(date(2010, 1, 1), 0, 2, 1.0), (date(2010, 1, 1), 2, 1, 0.5)]


def test_words_of_any_script_and_length(spark):
    texts = [("Great GREAT café 42", 5), ("great, Naïve été", 4), ("dull " * 50_000, 1), ("", 2), ("between", 3), (None, 5)]
    rows = [dict(review_text=t, rating=r) for t, r in texts]
    found = {r.word: tuple(r)[1:] for r in words.praise_and_complaint_words(reviews_frame(spark, rows)).collect()}
    assert found.keys() == {"great", "café", "naïve", "été", "dull"}
    assert found["great"] == (2, 0, pytest.approx((2.5 / 3) / (0.5 / 3))) and found["dull"] == (0, 1, pytest.approx(0.5 / 1.5))


def test_later_versions_never_reach_earlier_years(spark):
    first = dict(review_id="r", book_id="1", rating=5, date_added=written(date(2009, 5, 1)))
    rows = [first, first | dict(date_updated=written(date(2011, 12, 31), "-0800", "20:00:00"), rating=None),
            dict(review_id="s", book_id="2", rating=1, date_added="", date_updated=written(date(2013, 1, 1))), dict(review_id="t", rating=1)]
    found = sorted(tuple(r)[:4] for r in history.reviews_as_of(reviews_frame(spark, rows)).collect())
    assert found == [("r", y, "1", 5 if y < 2012 else None) for y in range(2009, 2014)] + [("s", 2013, "2", 1)]


def test_a_flood_of_reviews_is_a_burst_and_steady_ones_are_not(spark):
    rows = []
    for week in range(20):
        day = date(2010, 1, 4) + timedelta(weeks=week, days=week % 7)
        for book, number in (("steady", 30), ("flood", 40 if week == 15 else 1 if week % 2 else 0)):
            rows += [dict(book_id=book, review_id=f"{book}-{week}-{i}", rating=1, date_added=written(day)) for i in range(number)]
    found = history.rating_bursts(reviews_frame(spark, rows * 2)).collect()
    assert [(r.book_id, r.week_start, r.num_reviews, r.usual_reviews) for r in found if r.is_burst] == [
        ("flood", date(2010, 4, 19), 40, 0.5)]
    assert {r.usual_reviews for r in found if r.book_id == "steady"} == {None, 30.0}


def test_a_year_in_books(spark):
    books = spark.createDataFrame([("1", "One"), ("1", "Old")], "book_id string, title string")
    day, next_year = written(date(2010, 6, 1)), written(date(2011, 1, 1), "+1200", "01:00:00")
    rows = [dict(user_id="a", book_id="1", rating=3, read_at=day), dict(user_id="a", book_id=" 1", rating=5, read_at=day),
            dict(user_id="a", book_id="2", rating=5, read_at=day), dict(user_id="b", book_id="2", read_at=day),
            dict(user_id="b", book_id="2", rating=2, read_at=next_year), dict(user_id="b", book_id="3", rating=2, read_at="")]
    found = sorted(tuple(r) for r in readers.reader_year_in_books(books, reviews_frame(spark, rows * 2)).collect())
    assert found == [("a", 2010, 2, 5.0, "1", "One", 0.5), ("b", 2010, 1, None, None, None, 0.0),
                     ("b", 2011, 1, 2.0, "2", "UNKNOWN_TITLE", 0.0)]


def test_series_are_read_from_titles(spark):
    books = spark.createDataFrame([("1", "A (Quill Harbour, #1; Lamp Street #12) "), ("2", "B (x) (QUILL harbour #3)"), ("3", "C (Lamp Street #1.5)"),
                                   ("4", "D (#2)"), ("1", "A"), ("5", "E (Quill Harbour, #1)"), ("6", "F (Quill Harbour, #1) extra")],
                                  "book_id string, title string")
    rows = [dict(user_id=u, book_id=b) for u, b in (("a", "1"), ("a", "5"), ("a", "2"), ("b", "1"), ("c", "2"), (" ", "1"))] * 2
    found = sorted(tuple(r) for r in readers.series_read_through(books, reviews_frame(spark, rows)).collect())
    assert found == [("lamp street", 12, 1, 2, None), ("quill harbour", 1, 2, 2, 1), ("quill harbour", 3, 1, 2, None)]


def test_empty_tables(spark):
    none = reviews_frame(spark, [])
    books = spark.createDataFrame([], "book_id string, authors string")
    for report in (similar.similar_books, similar.book_recommendations, readers.reader_retention, words.praise_and_complaint_words,
                   history.reviews_as_of, history.rating_bursts, lambda r: readers.author_readership(books, r)):
        assert report(none).count() == 0
