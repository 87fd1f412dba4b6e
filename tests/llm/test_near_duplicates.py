import itertools
import random

import pyarrow as pa

from shelfwise.llm.components import connected_components
from shelfwise.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from shelfwise.llm.shingles import shingle_sets


def brute_force(rows, width, percent):
    """Component of every id by comparing all pairs of Python sets."""
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            p, q = sorted((find(a), find(b)))
            root[q] = p
    return {i: (len(sets[i]), find(i)) for i in sets}


def varied_rows():
    """Invented texts: groups of near copies with growing edits, copies, short and odd rows."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for size in (60, 12, 6, 3, 1, 1):
        base = [rng.choice(words) for _ in range(rng.choice((40, 80, 160)))]
        for _ in range(size):
            text = list(base)
            for _ in range(rng.randrange(0, 5)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append(" ".join(text))
    rows += ["", None, " \t\n", "one", "One", "one two", "one two three", "ONE two\nthree", "é É", "é é",
             "a b c d " * 300, "a b c d " * 200]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_components_equal_brute_force(spark):
    rows = varied_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, set_id string")
    for width, percent in ((3, 90), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id)
                 for r in near_duplicate_components(docs, width, percent).collect()}
        assert found == brute_force(rows, width, percent)


def test_one_document_of_each_group_stays(spark):
    rows = varied_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, gram string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    want = {i for i, (_, c) in brute_force(rows, 5, 80).items() if c == i}
    assert {r.doc_id for r in kept.collect()} == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_components(docs).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}


def test_words_end_at_ascii_blanks_only():
    texts = [" a  B\tc\n", "", None, "a\x1cb\x0bc", "\x85 x\u2003y", "É é", "a" * 300_000 + " b", "  "]
    for width in (1, 3):
        for text, found in zip(texts, shingle_sets(pa.array(texts), width)):
            w = (text or "").encode().lower().split()
            assert len(found) == len({tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else ())
    alone = [next(shingle_sets(pa.array([t], pa.string()), 3)).tolist() for t in texts]
    assert alone == [x.tolist() for x in shingle_sets(pa.array(["x y"] + texts).slice(1), 3)]


def test_documents_without_copies_are_not_shuffled(spark):
    docs = spark.createDataFrame([(i, t) for i, t in varied_rows()], "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = drop_near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
