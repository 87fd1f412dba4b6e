"""The catalog history job, on export files made up for the tests."""

import os

from shelfwise.plans import catalog_history
from shelfwise.plans.jobs import main
from shelfwise.schemas import BOOK_HEADER


def entry(book, title, language="en"):
    return f"{book},{title},someone,4.0,10,1999,{language},1"


FILES = {
    "a 1%.csv": [BOOK_HEADER, entry("1", "One"), entry(" 1 ", ' "One" '), entry("2", "Two"), entry("1", "Uno") + ",more\r", ""],
    "b.csv": [entry("1", "Uno"), BOOK_HEADER, entry("2", "Two", ""), "2,too,few", entry(" ", "No id"), entry("2", '"Two, again"')],
    "c.csv": [BOOK_HEADER],
    "d.csv": [entry("2", "Two"), entry("1", "Uno"), entry("1", "One"), entry("3", "Three")],
}
VERSIONS = {
    ("1", 1, "One", "en", "a 1%.csv", 2, False), ("1", 2, "Uno", "en", "a 1%.csv", 5, False), ("1", 3, "One", "en", "d.csv", 3, True),
    ("2", 1, "Two", "en", "a 1%.csv", 4, False), ("2", 2, "Two", "", "b.csv", 3, False), ("2", 3, "Two, again", "en", "b.csv", 6, False),
    ("2", 4, "Two", "en", "d.csv", 1, True), ("3", 1, "Three", "en", "d.csv", 4, True)}


def land(folder, *names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write("\n".join(FILES[name]) + "\n")


def versions(spark, history):
    rows = catalog_history.read_catalog_history(spark, history).collect()
    found = {(r.book_id, r.version, r.title, r.language_code, r.source_file.rsplit("/", 1)[1].replace("%20", " ").replace("%25", "%"),
              r.line_no, r.is_current) for r in rows}
    assert len(found) == len(rows)
    return found


def test_any_order_of_files_gives_the_same_history(spark, scratch):
    for number, order in enumerate([[[*FILES]], [[name] for name in FILES], [["d.csv", "a 1%.csv"], ["c.csv"], ["b.csv"]]]):
        books, history = f"{scratch}/books-{number}", f"{scratch}/history-{number}"
        for names in order:
            land(books, *names)
            assert main(["catalog_history", books, history], spark) == 0
        assert versions(spark, history) == VERSIONS
    assert main(["catalog_history", books], spark) == 2


def test_a_file_is_merged_once(spark, scratch):
    land(f"{scratch}/books", *FILES)
    for _ in range(2):
        catalog_history.run_catalog_history(spark, f"{scratch}/books", f"{scratch}/history")
    stored = catalog_history.read_appended(spark, f"{scratch}/history", catalog_history.STORED)
    assert stored.count() == stored.distinct().count() == 10
    assert versions(spark, f"{scratch}/history") == VERSIONS


def test_blocks_do_not_show(spark, scratch, monkeypatch):
    land(f"{scratch}/books", *FILES)
    monkeypatch.setattr(catalog_history, "BLOCK_LINES", 2)
    catalog_history.run_catalog_history(spark, f"{scratch}/books", f"{scratch}/history")
    assert versions(spark, f"{scratch}/history") == VERSIONS
