"""The rating model on ratings made up for the tests."""

import random
from datetime import date

from shelfwise.operators import rating_model
from tests.test_reader_reports import reviews_frame, written


def made_up_reviews(rng):
    """Readers of two tastes rate books of two kinds; harsh readers take a star off."""
    for reader in range(120):
        for book in rng.sample(range(60), 25):
            stars = (5 if reader % 2 == book % 2 else 2) - (reader % 3 == 0)
            day = date(rng.choice([2010, 2011, 2012]), 3, 5)
            yield dict(user_id=f"r{reader} ", book_id=f"b{book}", rating=stars, date_added=written(day))


def test_tastes_are_learnt_and_every_pair_gets_a_number(spark, scratch, capsys):
    rows = [*made_up_reviews(random.Random(2))]
    late = written(date(2012, 5, 1))
    rows += [dict(user_id="new", book_id="b1", rating=5, date_added=late), dict(user_id="r1", book_id="new", rating=1, date_added=late),
             dict(user_id="new", book_id="new", rating=1, date_added=late), dict(user_id="new", book_id="new", rating=2, date_added=late),
             dict(user_id="r1", book_id="b1", rating=None, date_added=late), dict(user_id="r1", book_id="b1", rating=1, date_added="")]
    found = rating_model.train_and_test(reviews_frame(spark, rows), f"{scratch}/model").collect()
    pairs = {(r["user_id"].strip(), r["book_id"]) for r in rows if r["rating"] is not None and "2012" in r["date_added"]}
    assert {(r.user_id, r.book_id) for r in found} == pairs and len(found) == len(pairs)
    assert all(0 <= r.predicted_rating <= 5 for r in found)
    assert [r.actual_rating for r in found if (r.user_id, r.book_id) == ("new", "new")] == [1.5]
    errors = spark.read.parquet(f"{scratch}/model/test_error").first()
    assert errors.model_error < 0.7 * errors.mean_error and str(errors.model_error) in capsys.readouterr().out
    again = rating_model.load_rating_model(spark, f"{scratch}/model").predict(spark.createDataFrame(
        [(r.user_id, r.book_id) for r in found], "user_id string, book_id string"))
    assert {(r[0], r[1]): r[2] for r in again.collect()} == {(r[0], r[1]): r[3] for r in found}


def test_only_one_year_or_nothing(spark, scratch):
    one = [dict(user_id="a", book_id="b", rating=4, date_added=written(date(2012, 5, 1)))]
    assert [r.predicted_rating for r in rating_model.train_and_test(reviews_frame(spark, one), f"{scratch}/one").collect()] == [2.5]
    assert rating_model.train_and_test(reviews_frame(spark, []), f"{scratch}/none").count() == 0
