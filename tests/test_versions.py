"""Keeping the newest version of each review (rows made up for the test)."""

from shelfwise.operators.versions import latest_review_versions
from shelfwise.schemas import REVIEWS_SCHEMA


def review(rid, rating, updated, user="u1"):
    return (user, "b1", rid, rating, "text", "Mon Jan 01 09:00:00 +0000 2007", updated,
            "", "", 0, 0)


def test_newest_version_wins_and_repeats_collapse(spark):
    rows = [
        review("r1", 3, "Mon Jan 01 10:00:00 +0000 2007"),
        review("r1", 5, "Tue Jan 02 10:00:00 +0000 2007"),
        review("r1", 5, "Tue Jan 02 10:00:00 +0000 2007"),
        review("r2", 1, "Mon Jan 01 10:00:00 -0800 2007"),
        review("r2", 2, "Mon Jan 01 17:00:00 +0000 2007"),
        review("r3", 4, ""),
        review("r3", 2, "not a date"),
        review(None, 1, ""),
        review(None, 1, ""),
        review("", 2, ""),
        review("", 3, ""),
    ]
    got = latest_review_versions(spark.createDataFrame(rows, REVIEWS_SCHEMA))
    picked = sorted(((r.review_id or "-"), r.rating) for r in got.collect())
    # r2: 10:00 at -0800 is 18:00 UTC, later than 17:00 UTC.
    # r3: no parsable date; the greater whole row wins (user, book, id
    # tie, then rating 4 > 2).
    assert picked == [("-", 1), ("-", 1), ("-", 2), ("-", 3), ("r1", 5), ("r2", 1), ("r3", 4)]


def test_late_arrivals_match_a_row_by_row_scan(spark, tmp_path):
    # Made-up reviews in two files; dates mostly rise, some rows arrive late.
    import datetime as dt
    import random

    from shelfwise.operators.versions import late_review_arrivals

    rng = random.Random(3)
    start = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)
    files = []
    for f in range(2):
        rows = []
        for i in range(300):
            day = f * 300 + i - (rng.choice([0] * 9 + [40]) if i % 7 == 3 else 0)
            when = start + dt.timedelta(days=day, hours=rng.randint(0, 23))
            text = when.strftime("%a %b %d %H:%M:%S +0000 %Y")
            rows.append((f"u{i}", "b1", f"r{f}-{i}", 4, "t", text, text, "", "", 0, 0))
        path = str(tmp_path / f"part-{f}.parquet")
        spark.createDataFrame(rows, REVIEWS_SCHEMA).coalesce(1).write.parquet(path)
        files.append((path, rows))
    reviews = spark.read.parquet(*[p for p, _ in files])

    def parse(text):
        return dt.datetime.strptime(text, "%a %b %d %H:%M:%S %z %Y")
    expected, newest = set(), None
    for _, rows in sorted(files):
        for r in rows:
            added = parse(r[5])
            if newest is not None and (newest - added).total_seconds() / 86400 > 7:
                expected.add(r[2])
            newest = added if newest is None else max(newest, added)
    for block in (1_000_000, 17):
        got = {r.review_id for r in late_review_arrivals(reviews, 7.0, block).collect()}
        assert got == expected
    assert expected


def test_late_arrivals_match_duckdb(spark, sf_dir):
    import os

    import duckdb

    from shelfwise.operators.versions import LATE_REVIEW_ARRIVALS_SQL, late_review_arrivals
    from tests.helpers import norm_rows

    path = os.path.join(sf_dir, "reviews.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW reviews_in_order AS SELECT * FROM read_parquet('{path}', "
                "filename=true, file_row_number=true)")
    want = con.execute(LATE_REVIEW_ARRIVALS_SQL).fetchall()
    got = late_review_arrivals(spark.read.parquet(path)).select(
        "review_id", "user_id", "book_id", "date_added", "days_late").collect()
    assert norm_rows(got) == norm_rows(want)
    assert len(want) > 0


def test_date_anomalies_are_counted_per_year(spark):
    from shelfwise.operators.versions import review_date_anomalies
    rows = [
        review("r1", 3, "Mon Jan 01 10:00:00 +0000 2007"),
        review("r2", 3, "Sun Dec 31 10:00:00 +0000 2006"),
        review("r3", 3, "garbage"),
        review("r4", 3, ""),
    ]
    rows.append(("u9", "b1", "r5", 1, "t", "bad date", "", "", "", 0, 0))
    rows.append(("u9", "b1", "r6", 1, "t", "", "", "", "", 0, 0))
    got = [tuple(r) for r in review_date_anomalies(spark.createDataFrame(rows, REVIEWS_SCHEMA))
           .collect()]
    # Added dates: four in 2007 (one updated the day before), two not parsable.
    assert got == [(None, 2, 1, 0, 0), (2007, 4, 0, 1, 1)]
