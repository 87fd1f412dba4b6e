"""Reading export files, writing result folders and the batch jobs.

All export files and catalog rows written here are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import all_reports as jobs_all
from shelfwise.plans import exports, jobs, reports
from shelfwise.schemas import BOOK_HEADER, BOOKS_SCHEMA
from shelfwise.sources.files import write_delimited
from shelfwise.sources.lines import load_books_lines, read_data_lines, read_export_lines, typed_rows


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_line_numbers_survive_small_file_splits(spark, scratch):
    # Many small splits per file: every line must still get its number.
    folder = os.path.join(scratch, "exports")
    texts = {"a.csv": "".join(f"a{i},x\n" for i in range(1, 2001)),
             "b.csv": "".join(f"b{i},y\r\n" for i in range(1, 1501))}
    for name, text in texts.items():
        write_text(os.path.join(folder, name), text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_export_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.source_file), []).append((r.line_no, r.line))
    assert sorted(by_file["a.csv"]) == [(i, f"a{i},x") for i in range(1, 2001)]
    assert sorted(by_file["b.csv"]) == [(i, f"b{i},y\r") for i in range(1, 1501)]


def test_typed_load_skips_only_each_files_first_line(spark, scratch):
    folder = os.path.join(scratch, "books")
    header = ",".join(BOOKS_SCHEMA.names)
    write_text(os.path.join(folder, "one.csv"), f"{header}\n1,A,x,4.0,10,2001,eng,i\n\n")
    write_text(os.path.join(folder, "two.csv"),
               f"{header}\n2,B,y,3.5,5,2002,eng,j\n{header}\n")
    books = load_books_lines(read_export_lines(spark, folder))
    got = sorted(tuple(r) for r in books.select("book_id", "average_rating").collect())
    # The second header inside two.csv is data for a typed load.
    assert got == [("1", 4.0), ("2", 3.5), ("book_id", None)]


def test_one_pass_reading_gives_the_numbered_load(spark, scratch):
    # Made-up lines with quotes, backslashes, a second header, padding and carriage returns.
    folder = os.path.join(scratch, "books")
    header = ",".join(BOOKS_SCHEMA.names)
    write_text(os.path.join(folder, "one.csv"),
               f'{header}\n1,"A, ""b""",x,4.0,10,2001,eng,i\r\n \n\n 2 ,\\,"open,3.0,1,2002,eng,j\n')
    write_text(os.path.join(folder, "two.csv"), f"{header}\r\n#3,B,y,3.5,5, 2002,eng,j\n{header}\n\"4\",C")
    write_text(os.path.join(folder, "empty.csv"), "")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40b")
    try:
        one_pass = sorted(map(repr, typed_rows(read_data_lines(spark, folder), BOOKS_SCHEMA).collect()))
        numbered = sorted(map(repr, load_books_lines(read_export_lines(spark, folder)).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(one_pass) == 5
    assert one_pass == numbered


def test_job_usage_and_existing_output(spark, scratch, capsys):
    assert jobs.main([], spark=spark) == 2
    assert jobs.main(["rating_histogram", "only_one_path"], spark=spark) == 2
    assert jobs.main(["no_such_job", "a", "b"], spark=spark) == 2
    existing = os.path.join(scratch, "out")
    os.makedirs(existing)
    folder = os.path.join(scratch, "reviews")
    write_text(os.path.join(folder, "r.csv"), "user_id,book_id,review_id,rating\nu,1,r,5\n")
    assert jobs.main(["rating_histogram", folder, existing], spark=spark) == 1
    assert os.listdir(existing) == []


def test_label_job_writes_sorted_tab_separated_text(spark, scratch):
    folder = os.path.join(scratch, "reviews")
    write_text(os.path.join(folder, "r1.csv"),
               "user_id,book_id,review_id,rating,review_text\n"
               "u1,1,r1, 5 ,\"a, b\"\nu2,1,r2,4.0,x\nu3,2,r3,x\n"
               "user_id,book_id,review_id,rating,review_text\n"
               "u4,2,r4,5\nshort,line\n")
    out = os.path.join(scratch, "out")
    assert jobs.main(["rating_label_histogram", folder, out], spark=spark) == 0
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text == "4.0\t1\n5\t2\nx\t1\n"


def test_year_job_prints_three_decimals(spark, scratch):
    folder = os.path.join(scratch, "books")
    write_text(os.path.join(folder, "b.csv"),
               "book_id,title,authors,average_rating,ratings_count,publication_year\n"
               "1,A,x,3.24,1, 1839 \n2,B,y,3.85,1,1839\n3,C,z,4,1,2001\n4,D,z,bad,1,2001\n")
    out = os.path.join(scratch, "out")
    assert jobs.main(["avg_rating_by_year", folder, out], spark=spark) == 0
    lines = spark.read.text(out).collect()
    assert sorted(r.value for r in lines) == ["1839\t3.545\t2", "2001\t4.000\t1"]


def test_unquoted_exports_write_values_as_is(spark, scratch):
    books = spark.createDataFrame(
        [("1", "A, b", "x\ty", 4.0, 10, None, "eng", "0001"),
         ("2", 'Say "Hi"', None, float("nan"), None, "2001", "", None)], BOOKS_SCHEMA)
    tsv, csv = os.path.join(scratch, "tsv"), os.path.join(scratch, "csv")
    exports.export_books_tsv(books, tsv)
    exports.export_books_csv_unquoted(books, csv)
    tsv_lines = sorted(r.value for r in spark.read.option("lineSep", "\n").text(tsv).collect())
    assert tsv_lines == ["1\tA, b\tx\ty\t4.0\t10\t\teng\t0001", '2\tSay "Hi"\t\tNaN\t\t2001\t\t']
    csv_lines = sorted(r.value for r in spark.read.text(csv).collect())
    assert csv_lines[0] == "1,A, b,x\ty,4.0,10,,eng,0001"
    with pytest.raises(Exception):
        exports.export_books_tsv(books, tsv)


def test_quoted_csv_round_trip_keeps_values(spark, scratch):
    # Made-up rows with commas, quotes, padding, empty text and NaN.
    rows = [("1", "A, b", ' "q" ', 4.0, 10, " 2001 ", "eng", "0001"),
            ("2", "", "tab\there", float("nan"), None, None, "", "X"),
            ("3", "two\nlines", "cr\r", -0.5, 7, "1999", "x", "y")]
    books = spark.createDataFrame(rows, BOOKS_SCHEMA)
    back = exports.csv_round_trip_books(spark, books, os.path.join(scratch, "csv"))
    got = sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
                  for r in back.collect()), key=repr)
    want = sorted((tuple("NaN" if isinstance(v, float) and v != v else (None if v == "" else v)
                         for v in r) for r in rows), key=repr)
    assert got == want


def test_padded_values_are_written_in_quotes(spark, scratch):
    # A made-up row.
    rows = [("1", " padded ", "a,b", 4.0, 10, "2001", "", 'say "x"')]
    folder = os.path.join(scratch, "csv")
    exports.csv_round_trip_books(spark, spark.createDataFrame(rows, BOOKS_SCHEMA), folder)
    assert [r.value for r in spark.read.text(folder).collect()] == [
        '1," padded ","a,b",4.0,10,2001,,"say ""x"""']


def test_csv_round_trip_of_stored_catalog(spark, sf_dir, scratch):
    books = spark.read.parquet(os.path.join(sf_dir, "books.parquet"))
    back = exports.csv_round_trip_books(spark, books, os.path.join(scratch, "csv"))
    cleaned = books.select(*[F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
                             if f.dataType.simpleString() == "string" else F.col(f.name)
                             for f in BOOKS_SCHEMA.fields])
    assert back.exceptAll(cleaned).count() == 0
    assert cleaned.exceptAll(back).count() == 0


def test_report_output_reads_back(spark, scratch):
    books = spark.createDataFrame(
        [("1", "A, with comma", "x", 4.6, 2000, "2001", "eng", "i")], BOOKS_SCHEMA)
    out = os.path.join(scratch, "popular")
    write_delimited(reports.popular_highly_rated_books(books), out, ",")
    back = jobs.JOBS["popular_highly_rated_books"].read_output(spark, out).collect()
    assert [tuple(r) for r in back] == [("1", "A, with comma", 4.6, 2000)]


def test_all_reports_match_the_single_jobs(spark, scratch):
    # Made-up exports with a concatenated second header and dirty values.
    books_dir, reviews_dir = os.path.join(scratch, "books"), os.path.join(scratch, "reviews")
    header_b = ",".join(BOOKS_SCHEMA.names)
    write_text(os.path.join(books_dir, "b1.csv"),
               f"{header_b}\n1,\"A, a\",x,4.6,1200,1999,eng,i\n2,B,y,bad,5, 2001 ,spa,j\n"
               f"{header_b}\n3,,z,4.0,2000,2001,eng,k\n1,\"A, a\",x,4.6,1200,1999,eng,i\n")
    write_text(os.path.join(reviews_dir, "r1.csv"),
               "user_id,book_id,review_id,rating,review_text\n"
               "u1,1,r1,5,\"nice, \"\"very\"\"\"\nu2, 1 ,r2,4,ok\n,3,r3,x,bad\nu4,9,r4,2,orphan\n")
    out_root = os.path.join(scratch, "all")
    summary = {r.report: r.num_lines for r in
               jobs_all.run_all_reports(spark, books_dir, reviews_dir, out_root).collect()}
    assert set(summary) == set(jobs.JOBS)
    for name, job in jobs.JOBS.items():
        single = os.path.join(scratch, f"single-{name}")
        inputs = [books_dir if i == "books" else reviews_dir for i in job.inputs]
        job.run(spark, *inputs, single)
        together = sorted(r.value for r in spark.read.text(os.path.join(out_root, name)).collect())
        alone = sorted(r.value for r in spark.read.text(single).collect())
        assert together == alone, name
        assert summary[name] == len(alone)


def test_command_line_usage_error_exits_with_status_2():
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "shelfwise.plans.jobs", "rating_histogram"],
                          cwd=root, capture_output=True, text=True, timeout=120)
    assert done.returncode == 2
    assert "usage:" in done.stderr


def test_typed_load_of_some_columns_equals_the_full_load(spark, sf_dir):
    from shelfwise.sources.lines import load_reviews_lines
    book_lines = spark.read.parquet(os.path.join(sf_dir, "book_lines.parquet"))
    review_lines = spark.read.parquet(os.path.join(sf_dir, "review_lines.parquet"))
    for lines, load, cols in [
            (book_lines, load_books_lines, ["book_id", "average_rating", "language_code"]),
            (book_lines, load_books_lines, ["title", "ratings_count"]),
            (review_lines, load_reviews_lines, ["user_id", "rating"]),
            (review_lines, load_reviews_lines, ["book_id", "n_comments"])]:
        part = load(lines, cols)
        full = load(lines).select(*cols)
        assert part.columns == cols
        assert part.exceptAll(full).count() == 0 and full.exceptAll(part).count() == 0


def test_all_command_checks_its_arguments(spark, scratch):
    assert jobs.main(["all", "books_only"], spark=spark) == 2
    out = os.path.join(scratch, "root")
    os.makedirs(os.path.join(out, "rating_histogram"))
    assert jobs.main(["all", scratch, scratch, out], spark=spark) == 1


def test_csv_round_trip_matches_its_statement(spark, sf_dir, scratch):
    from shelfwise.plans.exports import CSV_ROUND_TRIP_BOOKS_SQL
    from tests.helpers import duck, norm_rows
    books = spark.read.parquet(os.path.join(sf_dir, "books.parquet"))
    back = exports.csv_round_trip_books(spark, books, os.path.join(scratch, "csv"))
    want = duck(sf_dir).execute(CSV_ROUND_TRIP_BOOKS_SQL).fetchall()
    assert norm_rows(back.collect()) == norm_rows(want)


def test_exports_match_their_statements(spark, sf_dir, scratch):
    from shelfwise.plans.exports import EXPORT_BOOKS_CSV_UNQUOTED_SQL, EXPORT_BOOKS_TSV_SQL
    from tests.helpers import duck
    books = spark.read.parquet(os.path.join(sf_dir, "books.parquet"))
    for write, sql, name in [(exports.export_books_tsv, EXPORT_BOOKS_TSV_SQL, "tsv"),
                             (exports.export_books_csv_unquoted, EXPORT_BOOKS_CSV_UNQUOTED_SQL,
                              "csv")]:
        out = os.path.join(scratch, name)
        write(books, out)
        got = sorted(r.value for r in spark.read.option("lineSep", "\n").text(out).collect())
        want = sorted(r[0] for r in duck(sf_dir).execute(sql).fetchall())
        assert got == want


def test_line_numbers_for_many_files_and_split_sizes(spark, scratch):
    # Made-up files of random lines (some empty, some with carriage returns
    # and long texts), read with several split sizes.
    import random
    rng = random.Random(11)
    folder = os.path.join(scratch, "many")
    expected = {}
    for f in range(7):
        lines = []
        for i in range(rng.randint(0, 400)):
            kind = rng.random()
            if kind < 0.1:
                line = ""
            elif kind < 0.2:
                line = f"f{f}-{i},x\r"
            else:
                line = f"f{f}-{i}," + "y" * rng.randint(0, 300)
            lines.append(line)
        write_text(os.path.join(folder, f"part{f}.csv"), "".join(x + "\n" for x in lines))
        expected[f"part{f}.csv"] = [(i + 1, x) for i, x in enumerate(lines)]
    for split in ("1024", "7000", "1000000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "100")
        try:
            got = read_export_lines(spark, folder).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        by_file = {name: [] for name in expected}
        for r in got:
            by_file[os.path.basename(r.source_file)].append((r.line_no, r.line))
        assert {k: sorted(v) for k, v in by_file.items()} == expected, split


def test_both_loads_skip_the_first_line_of_a_file(spark, scratch):
    """Also when it is blank, and the header after it is read as data."""
    folder = os.path.join(scratch, "exports")
    for number, text in enumerate((f"\n{BOOK_HEADER}\n1,A\n\n2,B\n", f"{BOOK_HEADER}\n3,C\n" + "4,D\n" * 3, "", "5,E")):
        write_text(os.path.join(folder, f"{number}.csv"), text)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        for size in ("20b", before):
            spark.conf.set(setting, size)
            one = typed_rows(read_data_lines(spark, folder), BOOKS_SCHEMA, ["book_id", "title"])
            other = load_books_lines(read_export_lines(spark, folder), ["book_id", "title"])
            want = [("1", "A"), ("2", "B"), ("3", "C"), *[("4", "D")] * 3, ("book_id", "title")]
            assert sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect())) == want
    finally:
        spark.conf.set(setting, before)
