"""Token counts of whole texts without shuffling their words.

A byte-level BPE tokenizer cuts a text into pre-tokens (words with the
blank before them, numbers, runs of signs) and encodes each on its own, so
a text has as many tokens as its pre-tokens have together.  Two tiers hold
those lengths.  The vocabulary lists the frequent pre-tokens; their
lengths are broadcast once.  The rest are encoded where they occur and
kept in a bounded cache of each worker.

Texts that the cut can't be repeated for exactly go through the tokenizer
whole: those with special tokens or with letters and numbers so new that
the tokenizer's library doesn't know them, and all texts of other kinds of
tokenizers.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.tables import read_table, whole_text
from shelfwise.llm.wordcache import PieceCache

# How byte-level BPE cuts texts.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def unknown_characters(tokenizer: Tokenizer) -> str:
    """Letters and numbers that the tokenizer's library takes for signs, as its Unicode tables are older.

    They come as the ranges of a pattern's character class.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = []
    for kind, known in ((r"\p{L}", " a"), (r"\p{N}", " 1")):
        text = "".join(known + c for c in regex.findall(kind, characters))
        found += [text[start] for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text) if end - start == 1]
    codes = sorted(map(ord, found))
    starts = [c for before, c in zip([-1, *codes], codes) if c != before + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -1]) if after != c + 1]
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends))


class TokenCounter:
    """Counts the tokens of texts with a serialised tokenizer.

    ``frequent`` and ``unknown`` are what ``frequent_lengths`` and
    ``unknown_characters`` give for it; without ``unknown`` it is found out anew.
    """

    def __init__(self, definition: str, frequent: dict[str, int] | None = None, unknown: str | None = None):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        cut = parts["pre_tokenizer"] or {}
        self.by_piece = (parts["normalizer"] is None and parts["model"]["type"] == "BPE"
                         and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
                         and not cut["add_prefix_space"])
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.unknown = unknown_characters(self.tokenizer) if self.by_piece and unknown is None else unknown or ""
        self.uncertain = regex.compile(rf"[\p{{Cn}}{self.unknown}]")
        self.lengths = PieceCache(self.count_pieces, frequent)

    def count_whole(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count_pieces(self, pieces: list[str]) -> list[int]:
        # One call for all: a batch would wake the library's threads for a few short words.
        encoded = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        lengths = Counter(encoded.word_ids)
        return [lengths[i] for i in range(len(pieces))]

    def can_cut(self, text: str) -> bool:
        """Whether PRE_TOKEN cuts the text as the library does."""
        return (self.by_piece and not any(s in text for s in self.special)
                and (text.isascii() or not self.uncertain.search(text)))

    def frequent_lengths(self) -> dict[str, int]:
        """The lengths of all vocabulary entries that are one pre-token."""
        if not self.by_piece:
            return {}
        words = [self.tokenizer.decode([i], skip_special_tokens=False) for i in self.tokenizer.get_vocab().values()]
        words = sorted({w for w in words if self.can_cut(w) and PRE_TOKEN.findall(w) == [w]})
        return dict(zip(words, self.count_pieces(words)))

    def count(self, text: str) -> int:
        if not self.can_cut(text):
            return self.count_whole([text])[0]
        pieces = PRE_TOKEN.findall(text)
        self.lengths.provide(pieces)
        return sum(map(self.lengths.__getitem__, pieces))


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A missing text is an empty one.  Columns of ``docs`` with these names
    are replaced; rows are neither dropped nor merged.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    counter = TokenCounter(definition)
    shared = docs.sparkSession.sparkContext.broadcast((definition, counter.frequent_lengths(), counter.unknown))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if tokenizer_path not in _counters:
            _counters[tokenizer_path] = TokenCounter(*shared.value)
        return pd.Series(map(_counters[tokenizer_path].count, texts), dtype="int64")

    return (docs.withColumns({"n_bytes": F.octet_length(whole_text()).cast("long"), "n_tokens": count(whole_text())})
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The token counts of every stored document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), path).drop("text")
