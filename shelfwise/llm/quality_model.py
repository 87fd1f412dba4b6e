"""A quality classifier trained without hand-made labels.

Several rough labellers vote junk, clean or nothing on every document.
Expectation-maximisation over all documents estimates how often each is
right, and from that the probability of junk behind every pattern of
votes.  Those probabilities are the targets of a linear scorer on hashed
character trigrams, which then judges every document by its text alone.

The scorer is fitted on about ``sample`` documents chosen by a hash of
their ids; votes are counted over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.quality_rules import rule_ledger
from shelfwise.llm.tables import read_table, staged

CELLS, SPREADS = 1 << 12, 16
# (junk, clean) conditions on the measurements; a labeller abstains between them.
LABELLERS = {
    "repeated words": ("100 * n_repeat_words > 40 * n_words", "100 * n_repeat_words < 10 * n_words"),
    "mostly repeats": ("100 * n_repeat_words > 60 * n_words", "100 * n_repeat_words < 20 * n_words"),
    "symbols": ("100 * n_symbols > 30 * n_words", "100 * n_symbols < 3 * n_words"),
    "symbol density": ("100 * n_symbols > 8 * word_chars", "100 * n_symbols < word_chars"),
    "letters": ("100 * (n_capitals + n_small) < 75 * word_chars", "100 * (n_capitals + n_small) > 80 * word_chars"),
    "capitals": ("n_capitals > n_small", "10 * n_capitals < n_small"),
    "repeated lines": ("100 * n_dup_lines > 30 * n_lines", "n_dup_lines = 0 and n_lines > 2"),
    "length": ("n_words < 5", "n_words > 60"),
    "word length": ("word_chars > 12 * n_words or word_chars < 2 * n_words",
                    "word_chars between 4 * n_words and 9 * n_words"),
}
ABSTAIN, CLEAN, JUNK = 0, 1, 2


def vote(ledger: DataFrame) -> DataFrame:
    """``(doc_id, votes)``: the votes as digits to base three."""
    digits = [F.expr(f"case when {junk} then {JUNK} when {clean} then {CLEAN} else {ABSTAIN} end") * 3**i
              for i, (junk, clean) in enumerate(LABELLERS.values())]
    return ledger.select("doc_id", sum(digits[1:], digits[0]).alias("votes"))


def junk_probabilities(counts: dict[int, int], passes: int = 50) -> dict[int, float]:
    """The probability of junk behind each vote pattern, by expectation-maximisation.

    Junk comes in kinds that few labellers notice, so one vote for junk is
    the first guess.  Then estimates, in turn, how each labeller votes on
    junk and on clean documents, and the probabilities.
    """
    patterns = sorted(counts)
    weights = np.array([counts[p] for p in patterns], float)
    votes = np.array([[p // 3**i % 3 for i in range(len(LABELLERS))] for p in patterns], int)
    votes = votes.reshape(-1, len(LABELLERS))
    belief = np.where((votes == JUNK).any(axis=1), 0.9, 0.01)
    score = np.zeros((2, len(patterns)))
    for _ in range(passes):
        for kind, share in enumerate((weights * (1 - belief), weights * belief)):
            score[kind] = np.log(share.sum() + 1)
            for cast in votes.T:
                table = np.bincount(cast, share, 3) + 1
                score[kind] += np.log(table / table.sum())[cast]
        belief = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return dict(zip(patterns, belief.tolist()))


def features(text: str | None) -> np.ndarray:
    """Hashed character trigrams scaled to unit length, and how often they recur on average."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    cells = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(20)
             if len(data) > 2 else np.zeros(0, np.uint32))
    counts = np.bincount(cells.astype(np.int64), minlength=CELLS)
    found = np.zeros(CELLS + SPREADS, np.float32)
    found[:CELLS] = np.log1p(counts)
    found /= max(float(np.linalg.norm(found)), 1e-9)
    recurring = len(cells) / max(1, np.count_nonzero(counts))
    found[CELLS + min(SPREADS - 1, int(2 * np.log2(max(1.0, recurring))))] = 1
    return found


def fit_scorer(x: np.ndarray, target: np.ndarray, passes: int = 300, rate: float = 20.0) -> np.ndarray:
    """Weights of a logistic scorer, the constant last, by gradient descent with momentum."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights, step = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(passes if len(x) else 0):
        error = 1 / (1 + np.exp(-x @ weights)) - target
        step = 0.9 * step - rate * (0.1 * (error @ x) / len(x) + 1e-6 * weights)
        weights = weights + step
    return weights


def fit_quality_model(docs: DataFrame, sample: int = 2000) -> np.ndarray:
    """The weights of the scorer for ``docs(doc_id, text)``."""
    votes = staged(vote(rule_ledger(docs)), "quality-votes")
    counts = {r["votes"]: r["count"] for r in votes.groupBy("votes").count().collect()}
    junk = junk_probabilities(counts)
    share = sample / max(1, sum(counts.values()))
    chosen = F.expr(f"pmod(xxhash64(doc_id, 'quality sample'), 1000003) < {share} * 1000003")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("votes"), pa.array(found, pa.binary())],
                                             names=["votes", "features"])

    # Both sides hold the sampled rows only.
    rows = (docs.select("doc_id", "text").where(chosen).join(votes.where(chosen), "doc_id").select("votes", "text")
            .mapInArrow(describe, "votes int, features binary").collect())
    rows.sort(key=lambda r: (r["votes"], bytes(r["features"])))
    x = np.array([np.frombuffer(r["features"], np.float32) for r in rows]).reshape(-1, CELLS + SPREADS)
    return fit_scorer(x, np.array([1 - junk[r["votes"]] for r in rows], np.float32))


def score_quality(docs: DataFrame, weights: np.ndarray, least_score: float = 0.5) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) and ``kept`` (at least ``least_score``).

    A missing text is an empty one.  Columns of ``docs`` with these names
    are replaced; rows are neither dropped nor merged.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([1 / (1 + np.exp(-float(features(t) @ weights[:-1] + weights[-1]))) for t in texts],
                         dtype="float64")

    return docs.withColumn("quality_score", score("text")).withColumn("kept", F.col("quality_score") >= least_score)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every stored document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, fit_quality_model(docs)).drop("text")
