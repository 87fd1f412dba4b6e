"""The weekly places stream, on reviews made up for the tests."""

import random
from datetime import date, timedelta

from shelfwise.operators.trending import weekly_places, weekly_review_counts
from shelfwise.streaming import jobs
from shelfwise.streaming.result_tables import read_latest
from tests.test_reader_reports import reviews_frame, written


def test_order_and_batches_do_not_matter(spark, scratch):
    rng = random.Random(3)
    rows = [dict(book_id=f"{min(rng.randrange(30), rng.randrange(30))} ", date_added=written(date(2010, 1, 1) + timedelta(rng.randrange(21))))
            for _ in range(600)] + [dict(book_id=" ", date_added=written(date(2010, 1, 1))), dict(book_id="1", date_added="")]
    want = {tuple(r) for r in weekly_places(weekly_review_counts(reviews_frame(spark, rows))).collect()}
    assert {r[0] for r in want} == {date(2009, 12, 28), date(2010, 1, 4), date(2010, 1, 11), date(2010, 1, 18)}
    for run in range(2):
        rng.shuffle(rows)
        incoming, result, checkpoint = (f"{scratch}/{run}/{name}" for name in ("incoming", "result", "checkpoint"))
        cuts = [0, 100, 101, 400, len(rows)]
        for first, last in zip(cuts, cuts[1:]):
            # Every start resumes from the progress of the one before.
            reviews_frame(spark, rows[first:last]).repartition(2).write.mode("append").parquet(incoming)
            jobs.start_weekly_trending_books(jobs.review_stream(spark, incoming, 1), result, checkpoint).awaitTermination()
            assert {tuple(r) for r in read_latest(spark, result).collect()} == {
                tuple(r) for r in weekly_places(weekly_review_counts(reviews_frame(spark, rows[:last]))).collect()}
        assert {tuple(r) for r in read_latest(spark, result).collect()} == want
