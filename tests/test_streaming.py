"""Streaming and incremental jobs: results equal the batch reports, and
restarts neither lose nor double count rows or files.

All review rows and export lines here are made up for the test.
"""

import os
import time

from pyspark.sql import functions as F

from shelfwise.plans import line_reports, reports
from shelfwise.schemas import REVIEWS_SCHEMA
from shelfwise.sources.lines import load_reviews_lines
from shelfwise.streaming import jobs
from shelfwise.streaming.result_tables import read_appended, read_latest
from tests.helpers import lines_frame, norm_rows

REVIEW_ROWS = [
    ("u1", "1", "r1", 5, "t", "", "", "", "", 0, 0),
    ("u2", " 1 ", "r2", 3, "t", "", "", "", "", 0, 0),
    (None, "2", "r3", 4, "t", "", "", "", "", 0, 0),
    ("", "2", "r4", None, "t", "", "", "", "", 0, 0),
    ("u5", "9", "r5", 1, "t", "", "", "", "", 0, 0),
    ("u1", "1", "r1", 5, "t", "", "", "", "", 0, 0),
    ("u6", None, "r6", 2, "t", "", "", "", "", 0, 0),
    ("u7", "", "r7", 0, "t", "", "", "", "", 0, 0),
]
BOOK_ROWS = [("1", "One", "a", 4.0, 1, "2001", "eng", "i"),
             ("1", "One again", "a", 4.0, 1, "2001", "eng", "i"),
             ("2", None, "b", 3.0, 1, "2002", "eng", "j")]


def land(spark, rows, folder, files):
    df = spark.createDataFrame(rows, REVIEWS_SCHEMA).repartition(files)
    df.write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()


def test_rating_histogram_stream_with_restart(spark, scratch):
    incoming, result, cp = (os.path.join(scratch, x) for x in ("in", "out", "cp"))
    land(spark, REVIEW_ROWS[:4], incoming, 2)
    run(jobs.start_rating_histogram(jobs.review_stream(spark, incoming, 1), result, cp))
    land(spark, REVIEW_ROWS[4:], incoming, 3)
    run(jobs.start_rating_histogram(jobs.review_stream(spark, incoming, 1), result, cp))
    run(jobs.start_rating_histogram(jobs.review_stream(spark, incoming, 1), result, cp))
    want = reports.rating_histogram(spark.createDataFrame(REVIEW_ROWS, REVIEWS_SCHEMA))
    assert norm_rows(read_latest(spark, result).collect()) == norm_rows(want.collect())
    # Five batches ran in two runs; each run kept only its two newest versions.
    versions = [d for d in os.listdir(result) if d.startswith("version=")]
    assert len(versions) == 4


def test_book_review_stats_stream_upserts(spark, scratch):
    incoming, result, cp = (os.path.join(scratch, x) for x in ("in", "out", "cp"))
    books = spark.createDataFrame(BOOK_ROWS, "book_id string, title string, authors string, "
                                  "average_rating double, ratings_count bigint, "
                                  "publication_year string, language_code string, isbn string")
    land(spark, REVIEW_ROWS[:3], incoming, 1)
    run(jobs.start_book_review_stats(jobs.review_stream(spark, incoming), books, result, cp))
    land(spark, REVIEW_ROWS[3:], incoming, 2)
    run(jobs.start_book_review_stats(jobs.review_stream(spark, incoming, 1), books, result, cp))
    got = read_latest(spark, result)
    want = reports.book_review_stats(books, spark.createDataFrame(REVIEW_ROWS, REVIEWS_SCHEMA))
    assert norm_rows(got.collect()) == norm_rows(want.collect())
    assert got.groupBy("book_id").count().where(F.col("count") > 1).count() == 0


def test_top_reviewed_books_stream(spark, scratch):
    incoming, result, cp = (os.path.join(scratch, x) for x in ("in", "out", "cp"))
    books = spark.createDataFrame(BOOK_ROWS, "book_id string, title string, authors string, "
                                  "average_rating double, ratings_count bigint, "
                                  "publication_year string, language_code string, isbn string")
    land(spark, REVIEW_ROWS, incoming, 3)
    run(jobs.start_top_reviewed_books(jobs.review_stream(spark, incoming, 1), books, result, cp,
                                      min_reviews=1))
    want = reports.top_reviewed_books(books, spark.createDataFrame(REVIEW_ROWS, REVIEWS_SCHEMA),
                                      min_reviews=1)
    assert norm_rows(read_latest(spark, result).collect()) == norm_rows(want.collect())


REVIEW_FILE_1 = ("user_id,book_id,review_id,rating,review_text\n"
                 "u1,1,r1,5,\"good, really\"\nu2,1,r2, 4 ,ok\n\nu3,2,r3,x,bad\n")
REVIEW_FILE_2 = ("user_id,book_id,review_id,rating,review_text\n"
                 "u4,2,r4,4.0,fine\nuser_id,book_id,review_id,rating\nu5,3,r5,5\n")


def write_file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_label_histogram_and_load_streams_count_each_file_once(spark, scratch):
    incoming = os.path.join(scratch, "in")
    write_file(incoming, "one.csv", REVIEW_FILE_1)
    label_out, label_cp = os.path.join(scratch, "labels"), os.path.join(scratch, "labels_cp")
    load_out, load_cp = os.path.join(scratch, "loaded"), os.path.join(scratch, "loaded_cp")
    for _ in range(2):
        run(jobs.start_rating_label_histogram(jobs.export_file_stream(spark, incoming),
                                              label_out, label_cp))
        run(jobs.start_load_reviews(jobs.export_file_stream(spark, incoming), load_out, load_cp))
    write_file(incoming, "two.csv", REVIEW_FILE_2)
    for _ in range(2):
        run(jobs.start_rating_label_histogram(jobs.export_file_stream(spark, incoming),
                                              label_out, label_cp))
        run(jobs.start_load_reviews(jobs.export_file_stream(spark, incoming), load_out, load_cp))
    lines = lines_frame(spark, REVIEW_FILE_1.rstrip("\n"), "one.csv").unionByName(
        lines_frame(spark, REVIEW_FILE_2.rstrip("\n"), "two.csv"))
    want_labels = line_reports.rating_label_histogram_lines(lines)
    assert norm_rows(read_latest(spark, label_out).collect()) == norm_rows(want_labels.collect())
    loaded = read_appended(spark, load_out, REVIEWS_SCHEMA)
    assert norm_rows(loaded.collect()) == norm_rows(load_reviews_lines(lines).collect())
    assert loaded.count() == 6


BOOK_FILES = {
    "a.csv": "book_id,title,authors,average_rating,ratings_count,publication_year\n"
             "1,A,x,3.24,1,1839\n2,B,y,bad,1,1839\n",
    "b.csv": "book_id,title,authors,average_rating,ratings_count,publication_year\n"
             "3,C,z,3.85,1, 1839 \n4,D,z,4,1,2001\n",
    "c.csv": "book_id,title,authors,average_rating,ratings_count,publication_year\n"
             "5,E,z,1e0,1,2001\n6,\"F, f\",z,2.5,1,0098\n",
}


def test_incremental_yearly_means_do_not_depend_on_file_grouping(spark, scratch):
    results = []
    for grouping in (["a.csv", "b.csv", "c.csv"], ["c.csv", "a.csv", "b.csv"]):
        base = os.path.join(scratch, "-".join(grouping))
        incoming, table, cp = (os.path.join(base, x) for x in ("in", "partials", "cp"))
        for name in grouping:
            write_file(incoming, name, BOOK_FILES[name])
            run(jobs.start_yearly_partials(jobs.export_file_stream(spark, incoming), table, cp))
        run(jobs.start_yearly_partials(jobs.export_file_stream(spark, incoming), table, cp))
        results.append([tuple(r) for r in jobs.yearly_means(read_latest(spark, table)).collect()])
    all_lines = None
    for name, text in BOOK_FILES.items():
        df = lines_frame(spark, text.rstrip("\n"), name)
        all_lines = df if all_lines is None else all_lines.unionByName(df)
    want = [tuple(r) for r in line_reports.avg_rating_by_year_lines(all_lines).collect()]
    assert results[0] == results[1] == want
    assert want == [("0098", 2.5, 1), ("1839", 3.545, 2), ("2001", 2.5, 2)]


def test_files_dated_long_ago_are_counted(spark, scratch):
    incoming, result, cp = (os.path.join(scratch, x) for x in ("in", "out", "cp"))
    month_ago = time.time() - 30 * 86400
    land(spark, REVIEW_ROWS[:4], incoming, 1)
    run(jobs.start_rating_histogram(jobs.review_stream(spark, incoming), result, cp))
    before = {e.path for e in os.scandir(incoming)}
    land(spark, REVIEW_ROWS[4:], incoming, 1)
    for name in {e.path for e in os.scandir(incoming)} - before:
        os.utime(name, (month_ago, month_ago))
    run(jobs.start_rating_histogram(jobs.review_stream(spark, incoming), result, cp))
    want = reports.rating_histogram(spark.createDataFrame(REVIEW_ROWS, REVIEWS_SCHEMA))
    assert norm_rows(read_latest(spark, result).collect()) == norm_rows(want.collect())

    lines, texts, progress = (os.path.join(scratch, x) for x in ("lines", "texts", "progress"))
    os.makedirs(lines)
    for name, rating, date in (("new.csv", 5, time.time()), ("old.csv", 3, month_ago)):
        path = os.path.join(lines, name)
        with open(path, "w") as file:
            file.write(f"u1,b1,r1,{rating},t,,,,,0,0\n")
        os.utime(path, (date, date))
        run(jobs.start_rating_label_histogram(jobs.export_file_stream(spark, lines), texts, progress))
    assert sorted(tuple(r)[-1] for r in read_latest(spark, texts).collect()) == [1, 1]
