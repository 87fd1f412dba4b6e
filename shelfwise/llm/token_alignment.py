"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes.  Wherever both end a token, a group
ends; each token of a group is linked with each token the other has there.
Counting how many documents link two ids tells which id of the second
tokenizer is the best partner of an id of the first.

Most groups hold one token on either side, which then stand for the same
bytes.  An array as long as the first vocabulary names the id with the same
bytes, so such pairs are counted in one vector of that length.  Only the
other pairs are shuffled to be counted, summed up per batch beforehand.

Neither tokenizer has a token that goes on beyond a blank before a word.
Texts are cut there, and what a word gives is kept in a bounded cache of
each worker.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwise.llm.shingles import text_slices
from shelfwise.llm.tables import read_table, staged
from shelfwise.llm.wordcache import PieceCache

MARKER = "▁"
# A blank that doesn't begin a word, and the places where texts with such blanks are cut.
LOOSE_BLANK = re.compile(r" (?![^\s\u180e])")
WORD_BEGINS = re.compile(r"(?<=[^ ])(?= [^\s\u180e])")
# Pairs whose document counts are sent to every worker; they take 16 bytes each.
FREQUENT_PAIRS = 1 << 20


def byte_of_character() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones for themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns a byte-level BPE tokenizer with a SentencePiece model."""

    def __init__(self, first_path: str, second_path: str, cache_bytes: int = 128 << 20):
        with open(first_path, encoding="utf-8") as file:
            definition = file.read()
        cut = json.loads(definition)["pre_tokenizer"] or {}
        if cut.get("type") != "ByteLevel" or not cut.get("use_regex", True) or cut["add_prefix_space"]:
            raise ValueError("the first tokenizer must be byte-level BPE that cuts texts into words")
        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = SentencePieceProcessor(model_file=second_path)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(MARKER in p.lstrip(MARKER) for p in pieces):
            raise ValueError("pieces of the second tokenizer must not go on beyond a blank")
        plain = byte_of_character()
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for token, i in self.first.get_vocab().items():
            self.first_bytes[i] = bytes(plain[c] for c in token) if set(token) <= plain.keys() else token.encode()
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(MARKER, " ").encode()
                             for i, p in enumerate(pieces)]
        ids = {p: i for i, p in reversed([*enumerate(self.second_bytes)]) if not self.second.is_byte(i)}
        # The id of the same bytes in the second vocabulary, or -1.
        self.same = np.array([ids.get(b, -1) for b in self.first_bytes], np.int64)
        self.words = PieceCache(self._align_words, limit=cache_bytes)

    def _align_words(self, words: list[str]) -> Iterator[tuple | None]:
        """``(groups as text, links, n_first, n_second)`` of each word after a blank; None where the bytes differ."""
        # Words that neither begin nor end in white space are encoded together.
        alone = [i for i, w in enumerate(words) if not w or w.endswith(" ") or LOOSE_BLANK.match(" " + w[0])]
        found: list[tuple | None] = [None] * len(words)
        for i in alone:
            found[i], = self._align_together([words[i]])
        rest = sorted(set(range(len(words))) - set(alone))
        for first in range(0, len(rest), 4096):
            part = rest[first:first + 4096]
            for i, value in zip(part, self._align_together([words[i] for i in part])):
                found[i] = value
        return iter(found)

    def _align_together(self, words: list[str]) -> list[tuple | None]:
        text = " " + " ".join(words)
        ours = self.first.encode_batch_fast([text], add_special_tokens=False)[0].ids
        theirs = self.second.encode(text[1:])
        pieces = [*map(self.first_bytes.__getitem__, ours)], [*map(self.second_bytes.__getitem__, theirs)]
        whole = text.encode()
        if not b"".join(pieces[0]) == b"".join(pieces[1]) == whole:
            return [None] if len(words) == 1 else [self._align_together([w])[0] for w in words]
        ends = [np.cumsum([*map(len, p)]) for p in pieces]
        both = np.intersect1d(*ends, assume_unique=True)
        # Where each group begins in either sequence, and how many tokens it has there.
        last = [np.searchsorted(e, both) + 1 for e in ends]
        starts = [np.concatenate(([0], x[:-1])) for x in last]
        sizes = [x - y for x, y in zip(last, starts)]
        n_links = sizes[0] * sizes[1]
        before = np.concatenate(([0], np.cumsum(n_links)))
        place = np.arange(before[-1]) - np.repeat(before[:-1], n_links)
        width = np.repeat(sizes[1], n_links)
        links = (np.array(ours, np.int64)[np.repeat(starts[0], n_links) + place // width] << 32
                 | np.array(theirs, np.int64)[np.repeat(starts[1], n_links) + place % width]).tobytes()
        groups = [f"{ours[a]}|{theirs[b]}" for a, b in zip(*(x.tolist() for x in starts))]
        for g in np.flatnonzero(n_links > 1).tolist():
            groups[g] = "|".join(",".join(map(str, side[x[g]:y[g]])) for side, x, y in zip((ours, theirs), starts, last))
        word_ends = np.searchsorted(both, np.cumsum([1 + len(w.encode()) for w in words])) + 1
        found, first, start, a, b = [], 0, 0, 0, 0
        for end, stop, next_a, next_b in zip(*(x.tolist() for x in (
                word_ends, 8 * before[word_ends], last[0][word_ends - 1], last[1][word_ends - 1]))):
            found.append((";".join(groups[first:end]), links[start:stop], next_a - a, next_b - b))
            first, start, a, b = end, stop, next_a, next_b
        return found

    def align_all(self, texts: list[str | None]) -> Iterator[tuple[str, np.ndarray, int, int]]:
        """``(groups as text, links, n_first, n_second)`` of a blank and each text.

        A link is the first id times 2**32 plus the second.  Without a text,
        and where the tokens don't give the text back, there are none.
        """
        cut = [[] if not t else t.split(" ") if not LOOSE_BLANK.search(" " + t)
               else [w[1:] for w in WORD_BEGINS.split(" " + t)] for t in texts]
        self.words.provide(chain.from_iterable(cut))
        for words in cut:
            found = [*map(self.words.__getitem__, words)]
            if not found or None in found:
                yield "", np.zeros(0, np.int64), 0, 0
            else:
                groups, links, ours, theirs = zip(*found)
                yield ";".join(groups), np.frombuffer(b"".join(links), np.int64), sum(ours), sum(theirs)


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(names: tuple[str, str]) -> Aligner:
    if names not in _aligners:
        _aligners[names] = Aligner(*map(SparkFiles.get, names))
    return _aligners[names]


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([*map(len, values)]))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(values).astype(np.int32))


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy()


ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "same array<int>, same_times array<int>, first array<int>, second array<int>, times array<int>")


def align_documents(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` with its numbers of tokens, groups and links, and its distinct pairs.

    ``same`` holds the first ids of pairs that stand for the same bytes,
    ``first`` and ``second`` the other pairs; the times tell how often each
    is linked.
    """
    for path in (first_path, second_path):
        docs.sparkSession.sparkContext.addFile(path)
    names = tuple(os.path.basename(path) for path in (first_path, second_path))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(names)
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column("text")):
                numbers, digests, parts = [], [], []
                for groups, links, ours, theirs in aligner.align_all(texts.to_pylist()):
                    numbers.append((ours, theirs, groups.count(";") + 1 if groups else 0, len(links)))
                    digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                    pairs, times = np.unique(links, return_counts=True)
                    a, b = pairs >> 32, pairs & 0xFFFFFFFF
                    equal = aligner.same[a] == b
                    parts.append((a[equal], times[equal], a[~equal], b[~equal], times[~equal]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)), *(pa.array(n, pa.int64()) for n in zip(*numbers)),
                     pa.array(digests, pa.string()), *(_lists([*p]) for p in zip(*parts))],
                    names=["doc_id", *(c.split()[0] for c in ALIGNED.split(", "))])
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {ALIGNED}")


def count_same_pairs(aligned: DataFrame) -> np.ndarray:
    """In how many rows each first id is linked with the id of the same bytes, as one vector."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_flat(batch.column("same")), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    sums = aligned.select("same").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(1 + max((r["id"] for r in sums), default=0), np.int64)
    for i, n in sums:
        counts[i] = n
    return counts


def count_other_pairs(aligned: DataFrame) -> DataFrame:
    """``(pair, n)``: in how many rows all other pairs are linked; a pair is the first id times 2**32 plus the second."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = _flat(batch.column("first")).astype(np.int64) << 32 | _flat(batch.column("second"))
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(pairs, return_counts=True))], names=["pair", "n"])

    return (aligned.select("first", "second").mapInArrow(count, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")))


def _frequent(pairs: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """The pairs in more than one row and their counts, by pair; only the most frequent when there are over ``most``.

    The last value tells whether these are all.
    """
    level = F.floor(8 * F.log2("n"))
    sizes = dict(pairs.where("n > 1").groupBy(level.alias("level")).count().collect())
    lowest, total = None, 0
    for value in sorted(sizes, reverse=True):
        if total + sizes[value] > most:
            break
        lowest, total = value, total + sizes[value]
    chosen = pairs.where("n > 1").where(level >= lowest if lowest is not None else F.lit(False)).toArrow()
    order = np.argsort(chosen["pair"].to_numpy())
    return chosen["pair"].to_numpy()[order], chosen["n"].to_numpy()[order], total == sum(sizes.values())


def compare_tokenizers(docs: DataFrame, first_path: str, second_path: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers line up in every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is in as many rows as any pair of its first
    id), ``count_sum`` (those numbers of rows, summed over the links) and
    ``groups_sha256``.  A missing or empty text, and one that the tokens
    don't give back, has zeros and an empty digest.  Repeated rows count,
    and are returned, one by one; other columns are ignored.

    The counts of frequent pairs are broadcast; the links of any other pairs
    are joined with their counts.
    """
    aligned = staged(align_documents(docs, first_path, second_path)
                     .withColumn("row", F.monotonically_increasing_id()), "aligned-documents")
    same = count_same_pairs(aligned)
    others = staged(count_other_pairs(aligned), "token-pairs")
    best = same.copy()
    # At most one row for each id of the vocabulary.
    for i, n in others.groupBy(F.shiftright("pair", 32).alias("id")).agg(F.max("n")).collect():
        if i >= len(best):
            best = np.concatenate((best, np.zeros(i + 1 - len(best), np.int64)))
        best[i] = max(best[i], n)
    pairs, counts, complete = _frequent(others, frequent_pairs)
    shared = docs.sparkSession.sparkContext.broadcast((same, best, pairs, counts))
    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same, best, pairs, counts = shared.value
        for batch in batches:
            ids, first = _flat(batch.column("same")), _flat(batch.column("first"))
            links = first.astype(np.int64) << 32 | _flat(batch.column("second"))
            n = np.ones(len(links), np.int64)
            known = np.full(len(links), complete)
            if len(pairs):
                at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
                met = pairs[at] == links
                n[met], known = counts[at[met]], known | met
            sums = []
            for column, n_rows, most, use in (("same_times", same[ids], best[ids], np.ones(len(ids), bool)),
                                              ("times", n, best[first], known)):
                times = _flat(batch.column(column)) * use
                bounds = np.concatenate(([0], np.cumsum(batch.column(column).value_lengths().to_numpy())))
                for values in (times * (n_rows == most), times * n_rows):
                    total = np.concatenate(([0], np.cumsum(values)))
                    sums.append(total[bounds[1:]] - total[bounds[:-1]])
            left = np.concatenate(([0], np.cumsum(~known)))[bounds]
            rest = pa.ListArray.from_arrays(left.astype(np.int32), pa.StructArray.from_arrays(
                [pa.array(links[~known]), pa.array(_flat(batch.column("times"))[~known])], names=["pair", "times"]))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(sums[0] + sums[2]), pa.array(sums[1] + sums[3]), rest],
                names=[*kept, "n_best", "count_sum", "rest"])

    kinds = [f"{c} {aligned.schema[c].dataType.simpleString()}" for c in kept]
    found = aligned.mapInArrow(look_up, ", ".join(
        [*kinds, "n_best long, count_sum long, rest array<struct<pair: long, times: int>>"]))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    if complete:
        return found.select(columns)
    found = staged(found, "linked-documents")
    tops = docs.sparkSession.createDataFrame([(int(i), int(best[i])) for i in np.flatnonzero(best)], "id long, most long")
    rare = (found.select("row", F.inline("rest")).join(others, "pair")
            .join(F.broadcast(tops), F.shiftright("pair", 32) == F.col("id"))
            .groupBy("row").agg(F.sum(F.expr("if(n = most, times, 0)")).alias("best"), F.sum(F.expr("times * n")).alias("sum")))
    return (found.join(rare, "row", "left")
            .withColumns({"n_best": F.expr("n_best + coalesce(best, 0)"), "count_sum": F.expr("count_sum + coalesce(sum, 0)")})
            .select(columns))


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of two tokenizers over every stored document."""
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return compare_tokenizers(read_table(spark, folder, "documents"), first, second)
