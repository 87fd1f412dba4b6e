"""Fair ratings against the offsets solved for directly, on ratings made up for the tests."""

import random

import numpy as np

from shelfwise.operators.fair_ratings import PRIOR_RATINGS, fair_book_ratings

SCHEMA = "user_id string, book_id string, rating int"


def solved(rows):
    """``{book: (readers, mean, fair rating)}`` from one dense system over all readers and books."""
    pairs = {}
    for user, book, rating in rows:
        user, book = (user or "").strip(), (book or "").strip()
        if user and book and rating is not None:
            pairs.setdefault((user, book), []).append(rating)
    rated = {pair: np.mean(stars) for pair, stars in pairs.items()}
    names = sorted({("u", u) for u, _ in rated} | {("b", b) for _, b in rated})
    effects = np.zeros((len(rated), len(names)))
    for row, (user, book) in enumerate(rated):
        effects[row, names.index(("u", user))] = effects[row, names.index(("b", book))] = 1
    stars = np.array(list(rated.values()))
    offsets = np.linalg.solve(effects.T @ effects + PRIOR_RATINGS * np.eye(len(names)), effects.T @ (stars - stars.mean()))
    return {name: (sum(b == name for _, b in rated), np.mean([r for (_, b), r in rated.items() if b == name]), stars.mean() + offset)
            for (kind, name), offset in zip(names, offsets) if kind == "b"}


def rate(spark, rows):
    return {r.book_id: tuple(r)[1:] for r in fair_book_ratings(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_equal_to_the_direct_solution(spark):
    draw = random.Random(3)
    rows = [(f"u{min(draw.randrange(60), draw.randrange(60))}", f" b{draw.randrange(12) * draw.randrange(4)}", draw.randrange(6))
            for _ in range(400)]
    rows += [(f"v{i}", "b0", 5) for i in range(200)] + [("u0", f"c{i}", 1) for i in range(100)]
    rows += [(None, "b1", 5), (" ", "b1", 5), ("u1", "", 5), ("u1", "b1", None), ("alone", "apart", 0), rows[0]]
    found, want = rate(spark, rows), solved(rows)
    assert found.keys() == want.keys()
    np.testing.assert_allclose([found[b] for b in want], list(want.values()), atol=1e-9)
    higher = rate(spark, [(u, b, r if r is None else r + 1) for u, b, r in rows])
    np.testing.assert_allclose([higher[b][2] - 1 for b in want], [found[b][2] for b in want], atol=1e-9)


def test_harsh_readers_do_not_sink_a_book(spark):
    shared = [f"s{i}" for i in range(20)]
    harsh = [(f"h{i}", b, r) for i in range(10) for b, r in [("x", 2), *((s, 1) for s in shared)]]
    kind = [(f"k{i}", b, r) for i in range(10) for b, r in [("y", 4), *((s, 5) for s in shared)]]
    found = rate(spark, harsh + kind)
    assert found["x"][1] < found["y"][1] and found["x"][2] > found["y"][2]


def test_equal_and_no_ratings(spark):
    assert rate(spark, [("u", "a", 3), ("v", "b", 3)]) == {"a": (1, 3.0, 3.0), "b": (1, 3.0, 3.0)}
    assert rate(spark, [("u", "a", None)]) == {}
