"""The clean reviews job, on export files made up for the tests."""

import os
from datetime import datetime

from shelfwise.plans import clean_reviews
from shelfwise.plans.jobs import main
from shelfwise.schemas import REVIEW_HEADER
from tests.helpers import duck, norm_rows

DAY = "Tue Nov 17 11:37:35 -0800 2009"


def line(review="r1", stars="4", text="fine", added=DAY, updated=DAY, user="u", votes="1"):
    return f"{user},b,{review},{stars},{text},{added},{updated},,x,{votes},2"


FIRST = [REVIEW_HEADER, line(), line(updated="Wed Nov 18 11:37:35 -0800 2009", text='" a, ""b"" "'), line("r2", updated=""),
         "", line("r3", stars="6"), line("r3", added="Tue Feb 30 11:37:35 -0800 2009"), line(" \t"), "u,b,r4,3", REVIEW_HEADER,
         line("r5", stars=" 0 ", votes="1.5") + ",extra\r"]
SECOND = [line("r2", updated="soon", text="last of equals"), line(text="older", updated="Mon Nov 16 11:37:35 -0800 2009")]


def test_every_line_has_one_fate(spark, scratch):
    os.makedirs(f"{scratch}/in/deep")
    for name, lines in (("in/a.csv", FIRST), ("in/deep/b.csv", SECOND)):
        with open(f"{scratch}/{name}", "w", newline="") as file:
            file.write("\n".join(lines) + "\n")
    assert main(["clean_reviews", f"{scratch}/in", f"{scratch}/out"], spark) == 0
    clean = {r.review_id: r for r in spark.read.parquet(f"{scratch}/out/clean").collect()}
    assert {i: (r.rating, r.review_text, r.n_votes) for i, r in clean.items()} == {
        "r1": (4, ' a, "b" ', 1), "r2": (4, "last of equals", 1), "r5": (0, "fine", None)}
    assert clean["r1"].date_added == datetime(2009, 11, 17, 19, 37, 35) and clean["r1"].started_at is None
    bad = {(os.path.basename(r.source_file), r.line_no, r.reason, r.line)
           for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert bad == {("a.csv", n, reason, FIRST[n - 1]) for n, reason in (
        (5, "too few fields"), (6, "bad rating"), (7, "bad date added"), (8, "missing id"), (9, "too few fields"))}
    headers, good = 2, 6
    assert headers + good + len(bad) == len(FIRST + SECOND)
    assert main(["clean_reviews", f"{scratch}/in", f"{scratch}/out"], spark) == 1
    assert main(["clean_reviews", f"{scratch}/in"], spark) == 2


def test_stored_lines(spark, data_dir):
    for folder in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        judged = clean_reviews.judged_lines(spark.read.parquet(f"{folder}/review_lines.parquet"))
        found = [tuple(r) for r in clean_reviews.current_reviews(judged).collect()]
        assert norm_rows(found) == norm_rows(duck(folder).execute(clean_reviews.CLEAN_REVIEWS_SQL).fetchall())
