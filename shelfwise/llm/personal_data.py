"""Personal data in texts: proposed by patterns, confirmed by checksums, weighed by context.

Patterns propose spans.  Validators confirm them: the Luhn digit of card
numbers, the mod-97 remainder of bank accounts, the ranges of address parts
and social security numbers.  Every kind has a score, which rises when a
word that belongs to the kind stands near the span.

E-mail addresses, IP addresses, card numbers and international phone
numbers always count.  The other kinds count when their score reaches
LEAST_SCORE, so strings that are only shaped like personal data need a
word such as "tel" or "visa" beside them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, whole_text, with_fields

LEAST_SCORE = 0.5
# What a word of the kind adds to the score, and how many characters away it may stand.
CONTEXT_GAIN, CONTEXT_REACH = 0.4, 40
CARD_WORDS = "card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta"
PHONE_WORDS = "phone|tel|call|mobile|cell|fax|telefon|handy|téléphone|teléfono|móvil"


def digits_of(span: str) -> list[int]:
    """The ASCII digits of a span."""
    return [int(c) for c in span if "0" <= c <= "9"]


def passes_luhn(span: str) -> bool:
    """Whether every second digit doubled (less 9 from 10 on) brings the sum to a multiple of ten."""
    digits = digits_of(span)[::-1]
    return sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def passes_mod_97(span: str) -> bool:
    """Whether an account number, its first four characters moved to the end and letters read from 10 on, leaves 1."""
    account = span.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _is_address(span: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in span.split("."))


def _is_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return area not in (0, 666) and area < 900 and group > 0 and serial > 0


@dataclass(frozen=True)
class Kind:
    """One sort of personal data; ``mark`` is a character that every span holds, if there is one."""
    name: str
    pattern: regex.Pattern
    valid: Callable[[str], bool]
    score: float
    context: regex.Pattern
    mark: str = ""


def _kind(name: str, pattern: str, valid: Callable[[str], bool], score: float, words: str, mark: str = "") -> Kind:
    near = regex.compile(rf"(?<!\p{{L}})(?:{words})(?!\p{{L}})", regex.I)
    return Kind(name, regex.compile(pattern), valid, score, near, mark)


# The first BASE kinds always count.  Runs are possessive and begin at their first
# character or where the last match ended, so long runs take linear time.
BASE = 4
KINDS = [
    _kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
          lambda s: True, 0.9, "mail|e-mail|email|contact|correo|courriel", "@"),
    _kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_address, 0.6, "ip|host|server|address|adresse", "."),
    _kind("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", lambda s: len(digits_of(s)) <= 19 and passes_luhn(s), 0.6, CARD_WORDS),
    _kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits_of(s)) <= 15, 0.6, PHONE_WORDS, "+"),
    _kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
          passes_mod_97, 0.6, "iban|account|bank|konto|compte|cuenta"),
    _kind("short_card", r"(?<![0-9][\x20-]|[0-9+])[0-9](?:[\x20-]?[0-9]){12,14}(?![\x20-]?[0-9])", passes_luhn, 0.2, CARD_WORDS),
    _kind("security_number", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _is_security_number, 0.3,
          "ssn|social|security", "-"),
    _kind("local_phone", r"(?<![0-9+.)-]|[0-9]\x20)\(?[0-9]{2,5}\)?[\x20/-][0-9]{2,5}(?:[\x20-]?[0-9]{2,5}){0,3}(?![0-9-])",
          lambda s: 7 <= len(digits_of(s)) <= 12, 0.2, PHONE_WORDS),
]


def _proposed(kind: Kind, text: str) -> Iterator[tuple[int, int]]:
    """The spans of a kind that its validator confirms, leftmost first and without overlaps."""
    if kind.mark in text:
        yield from (m.span() for m in kind.pattern.finditer(text) if kind.valid(m[0]))


def _score(kind: Kind, text: str, start: int, end: int) -> float:
    near = (kind.context.search(text, max(0, start - CONTEXT_REACH), start)
            or kind.context.search(text, end, end + CONTEXT_REACH))
    return round(kind.score + CONTEXT_GAIN * (near is not None), 2) if kind.score < 0.9 else kind.score


def find_personal_data(text: str | None) -> list[tuple[int, int, int, float]]:
    """``(index of the kind, start, end, score)`` of every span, by kind, then start; offsets in characters.

    Spans of the first kinds may overlap each other; one of a later kind
    touches none of an earlier kind.
    """
    text = text or ""
    found: list[tuple[int, int, int, float]] = []
    for number, kind in enumerate(KINDS):
        new = [(number, a, b, _score(kind, text, a, b)) for a, b in _proposed(kind, text)]
        if number >= BASE and new:
            taken = _Taken(found)
            new = [x for x in new if x[3] >= LEAST_SCORE and not taken.touches(x[1], x[2])]
        found += new
    return found


class _Taken:
    """The ground that spans cover, as ordered disjoint stretches."""

    def __init__(self, found: list[tuple[int, int, int, float]]):
        self.starts, self.ends = [], []
        for start, end in sorted((a, b) for _, a, b, _ in found):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        at = bisect_right(self.ends, start)
        return at < len(self.starts) and self.starts[at] < end


def _listed(found: list[tuple[int, int, int, float]]) -> str:
    return ",".join(f"{KINDS[kind].name}:{a}:{b}" for kind, a, b, _ in found)


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data of each text.

    Adds ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``n_other``,
    ``base_sha256`` (a digest of the spans of the first four kinds),
    ``spans`` (``kind:start:end``, comma-joined) and ``scores``, one for
    each span.  A missing text is an empty one and holds none.  Columns of
    ``docs`` with these names are replaced; rows are neither dropped nor
    merged.
    """
    counts = [f"n_{kind.name}" for kind in KINDS[:BASE]]
    names = [*counts, "n_other", "base_sha256", "spans", "scores"]

    @F.pandas_udf(", ".join([*(f"{c} long" for c in names[:BASE + 1]),
                             "base_sha256 string, spans string, scores array<double>"]))
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for found in map(find_personal_data, texts):
            base = [x for x in found if x[0] < BASE]
            rows.append((*(sum(x[0] == k for x in base) for k in range(BASE)), len(found) - len(base),
                         hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(found), [x[3] for x in found]))
        return pd.DataFrame(rows, columns=names)

    return with_fields(docs, scan(whole_text()), names)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by ``[kind]``; all rows and columns stay.

    Where spans overlap, one mark of the leftmost covers them.  A missing
    text stays missing.
    """
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def one(text: str) -> str:
            pieces, last = [], 0
            for start, end, kind in sorted((a, b, k) for k, a, b, _ in find_personal_data(text)):
                if start >= last:
                    pieces += [text[last:start], f"[{KINDS[kind].name}]"]
                last = max(last, end)
            return "".join([*pieces, text[last:]])
        return texts.map(one, na_action="ignore")

    return docs.withColumn("text", redact("text"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every stored document."""
    found = scan_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "scores", "n_other")
