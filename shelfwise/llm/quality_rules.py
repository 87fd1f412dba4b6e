"""Quality rules as a ledger of bits.

Every rule is evaluated once per text.  The ledger keeps the measurements
and one bit per failed rule; a policy is a named set of rules, that is, a
bit mask.  Applying another policy, or asking what a policy would keep
without one of its rules, needs the ledger only and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.shingles import text_slices, word_hashes, word_runs
from shelfwise.llm.tables import read_table

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_small"]
# Rule by bit: a failed condition on the measurements.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "capitals": "n_capitals > n_small and n_capitals > 20",
    "word_length": "word_chars > 20 * n_words or word_chars < 2 * n_words",
}
# Policies by version; later ones never change earlier ones.
POLICIES = {
    "base-1": ["few_words", "repeated_words"],
    "full-1": ["few_words", "repeated_words", "symbols", "repeated_lines", "capitals", "word_length"],
}


def policy_mask(policy: str) -> int:
    """The bits of the rules of a policy."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _count_repeats(words: np.ndarray) -> int:
    """Words that lie in a run of three words that occurs more than once."""
    runs = word_runs(words, 3)
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    covered = np.zeros(len(words), bool)
    for places in (order[1:][same], order[:-1][same]):
        for i in range(3):
            covered[places + i] = True
    return int(covered.sum())


def _count_lines(text: str) -> tuple[int, int]:
    """``(lines with a word, those equal to an earlier line)``."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines), len(lines) - len(set(lines))


def measure(texts: pa.Array) -> dict[str, list[int]]:
    """The measurements of each text; a missing one is an empty text."""
    found: dict[str, list[int]] = {m: [] for m in MEASURES}
    for part in text_slices(texts):
        words, places = word_hashes(part)
        for text, first, last in zip(pc.fill_null(part, "").to_pylist(), places[:-1], places[1:]):
            lines, repeated = _count_lines(text)
            letters = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=128)
            for name, value in zip(MEASURES, (
                    last - first, len(text) - letters[[*map(ord, BLANKS)]].sum(), letters[[*map(ord, SYMBOLS)]].sum(),
                    repeated, _count_repeats(words[first:last]), lines, letters[65:91].sum(), letters[97:123].sum())):
                found[name].append(int(value))
    return found


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``(doc_id, measurements..., failed)`` for every row of ``docs(doc_id, text)``.

    Bit i of ``failed`` is set when rule i fails.  A missing text is an
    empty one, which fails for having few words.  Repeated rows give
    repeated results; other columns are ignored.
    """
    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[m], pa.int64()) for m in MEASURES)],
                names=["doc_id", *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", "text").mapInArrow(
        evaluate, ", ".join([f"doc_id {kind}", *(f"{m} long" for m in MEASURES)]))
    bits = [F.expr(rule).cast("int") * (1 << i) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]))


def fails(policy: str) -> Column:
    """Whether a ledger row fails some rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """``(rule, n_failed, n_only)`` for each rule of a policy.

    ``n_only`` counts the documents that would be kept without the rule.
    The rows of the ledger are first counted by their bits.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).alias("bit"))
                      for rule in POLICIES[policy]))
    return (patterns.select("bits", "count", F.explode(rules).alias("r")).groupBy("r.rule")
            .agg(F.sum(F.expr("if(bits & r.bit != 0, count, 0)")).alias("n_failed"),
                 F.sum(F.expr("if(bits = r.bit, count, 0)")).alias("n_only")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of every stored document, with the verdicts of both policies."""
    ledger = rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         fails("base-1").alias("base_failed"), (~fails("full-1")).alias("kept"), "failed")
