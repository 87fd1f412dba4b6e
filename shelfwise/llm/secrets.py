"""Credentials in texts: known shapes, and strings too random to be language.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Every other long run of key characters is put to a
battery of randomness tests for the encoding it seems to have:

* chi-squared uniformity of its alphabet.  Language is far from uniform,
  and the longer a string, the farther; so the statistic gives the
  probability that a piece of language of that length looks so even;
* the runs test, on characters above and below the middle of the alphabet;
* the serial correlation of neighbouring characters.

A string counts as random when the last two do not speak against it and
its first probability passes false-discovery control over all strings
tested in the document, in which longer strings have a larger weight.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, whole_text, with_fields

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "random"]
LEAST_ASSIGNED, LEAST_ACCESS = 6, 20

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
PART = re.compile("[^/]{20,}")
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Encodings by the characters they may use, narrowest first, with the chance
# that two characters of ordinary text in that alphabet are equal; joined words
# with capitals in between have fewer equal ones.
ENCODINGS = [(DIGITS, 0.15), (DIGITS + "ABCDEF", 0.125), (DIGITS + "abcdef", 0.125), (UPPER, 0.066), (LOWER, 0.066),
             (UPPER + "234567", 0.066), (DIGITS + UPPER, 0.066), (DIGITS + LOWER, 0.066), (UPPER + LOWER, 0.045), (DIGITS + UPPER + LOWER, 0.066),
             (UPPER + LOWER + DIGITS + "+/", 0.066), (UPPER + LOWER + DIGITS + "-_", 0.066)]
FALSE_DISCOVERY_RATE = 0.01
LEAST_RANDOM = 0.001
TYPICAL_LENGTH = 40


def _below(z: float) -> float:
    """The standard normal distribution function."""
    return 0.5 * math.erfc(-z / math.sqrt(2))


def infer_encoding(string: str) -> tuple[str, float] | None:
    """The narrowest alphabet that holds a string, if any does."""
    used = set(string)
    return next((e for e in ENCODINGS if used <= set(e[0])), None)


def randomness(string: str) -> tuple[float, float, float] | None:
    """``(language, runs, serial)`` probabilities of a string, None without an encoding.

    The first is how likely language looks so even, the others how likely
    a random string has such runs and such a correlation.
    """
    string = string.rstrip("=")
    encoding = infer_encoding(string)
    if not encoding:
        return None
    alphabet, match = encoding
    n, size = len(string), len(alphabet)
    statistic = size / n * sum(c * c for c in Counter(string).values()) - n
    beyond = n * (size * match - 1)
    language = _below((statistic - (size - 1 + beyond)) / math.sqrt(2 * (size - 1 + 2 * beyond)))
    ranks = [alphabet.index(c) for c in string]
    high = [2 * r >= size for r in ranks]
    up, down = sum(high), n - sum(high)
    runs = 0.0
    if up and down:
        middle = 2 * up * down / n + 1
        spread = max((middle - 1) * (middle - 2) / (n - 1), 1e-9)
        found = 1 + sum(a != b for a, b in zip(high, high[1:]))
        runs = 2 * _below(-abs(found - middle) / math.sqrt(spread))
    mean = sum(ranks) / n
    total = sum((r - mean) ** 2 for r in ranks)
    together = sum((a - mean) * (b - mean) for a, b in zip(ranks, ranks[1:]))
    serial = 2 * _below(-abs(together / total * math.sqrt(n))) if total else 0.0
    return language, runs, serial


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the strings to test: long runs, or their long parts between slashes where no encoding holds the run."""
    for m in CANDIDATE.finditer(text):
        if infer_encoding(m[0].rstrip("=")):
            yield m.span()
        else:
            yield from ((m.start() + part.start(), m.start() + part.end()) for part in PART.finditer(m[0]))


def random_strings(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of the random strings that touch none of ``taken``."""
    tested = []
    for start, end in candidates(text):
        if all(end <= a or start >= b for a, b in taken) and (found := randomness(text[start:end])):
            tested.append((found, (start, end)))
    if not tested:
        return []
    # Weighted Benjamini-Hochberg: weights average one over the tested strings.
    sizes = [min(b - a, TYPICAL_LENGTH) for _, (a, b) in tested]
    mean = sum(sizes) / len(sizes)
    ranked = sorted((found[0] * mean / size, i) for i, ((found, _), size) in enumerate(zip(tested, sizes)))
    passed = max((k for k, (p, _) in enumerate(ranked, 1)
                  if p <= FALSE_DISCOVERY_RATE * k / len(ranked)), default=0)
    return sorted(tested[i][1] for _, i in ranked[:passed] if min(tested[i][0][1:]) >= LEAST_RANDOM)


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, index of the kind, end)`` of every secret, in order; offsets in characters."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(a, 3, b) for a, b in random_strings(text, [(a, b) for a, _, b in found])]
    return sorted(found)


def _listed(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in found)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets of each text.

    Adds ``n_assign``, ``n_access``, ``n_hex``, ``n_random``, ``base_sha256``
    (a digest of the spans that the three patterns find) and ``spans``
    (``kind:start:end``, comma-joined by start).  A missing text is an empty
    one and holds none.  Columns of ``docs`` with these names are replaced;
    rows are neither dropped nor merged.
    """
    kind = "n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"

    @F.pandas_udf(kind)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = find_secrets(text)
            count = Counter(k for _, k, _ in found)
            base = _listed([x for x in found if x[1] < 3])
            rows.append((*(count[k] for k in range(4)), hashlib.sha256(base.encode()).hexdigest(), _listed(found)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in kind.split(", ")])

    return with_fields(docs, scan(whole_text()), [c.split()[0] for c in kind.split(", ")])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[kind]``; all rows and columns stay.

    Where secrets overlap, one mark of the first kind covers them.  A
    missing text stays missing.
    """
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            pieces, last = [], 0
            for start, kind, end in find_secrets(text):
                if start >= last:
                    pieces += [text[last:start], f"[{KINDS[kind]}]"]
                last = max(last, end)
            return "".join([*pieces, text[last:]]) if pieces else text
        return texts.map(one, na_action="ignore")

    changed = docs.withColumn("text", redact("text"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every stored document."""
    found = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")
