"""Drawing the documents that resemble a target collection, by importance weights.

A text's features are its runs of one to three words, hashed into BUCKETS
buckets.  A bucket gains weight by how much more often the target has its
features than the documents do; a document weighs the sum over its
features, and a random part that depends on its id alone turns the ranking
by weight into a draw without replacement.

Texts repeat each other line by line, so most work is done once per
distinct line: its features are hashed once, enter the counts of the
documents as often as the line occurs, and give one weight that is joined
to the documents holding the line.  Line ends separate words, so lines
never cut a word; the runs of words across line ends are hashed
separately for every document.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.shingles import text_slices
from shelfwise.llm.tables import read_table, staged

BUCKETS = 10_000
LONGEST_RUN = 3
# Bytes of words as they are hashed, 0 for those between words: letters in lower
# case, digits, and everything beyond ASCII.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0
                       for b in range(256)], np.uint8)

# CRC-32 of many byte strings at once.  crc(a + b) is crc(a) moved on by len(b) zero
# bytes, xor crc(b).  Moving on is linear, so it takes one look-up per byte of the value.
_STEP = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
_BLANK = np.uint32(zlib.crc32(b" "))
_SHORT = 64


def _moved(tables: np.ndarray, crcs: np.ndarray, which: np.ndarray | int) -> np.ndarray:
    """The values after the move of their table, one of 4 x 256 entries each."""
    found = tables[which, 0, crcs & 255]
    for i in range(1, 4):
        found = found ^ tables[which, i, (crcs >> np.uint32(8 * i)) & 255]
    return found


def _one_byte_on(crcs: np.ndarray) -> np.ndarray:
    return _STEP[crcs & 255] ^ (crcs >> np.uint32(8))


def _move_tables() -> tuple[np.ndarray, np.ndarray]:
    """Moves by 0 to 63 bytes, and by 64, 128, 256 ... bytes."""
    short = [np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]]
    for _ in range(_SHORT):
        short.append(_one_byte_on(short[-1]))
    long = [short.pop()]
    for _ in range(25):
        long.append(_moved(long[-1][None], long[-1], 0))
    return np.array(short), np.array(long)


_MOVES, _LONG_MOVES = _move_tables()


def _append(crcs: np.ndarray, last: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRCs of strings followed by others, given the others' CRCs and lengths."""
    found, rest, power = _moved(_MOVES, crcs, lengths % _SHORT), lengths // _SHORT, 0
    while rest.any():
        odd = np.flatnonzero(rest & 1)
        found[odd] = _moved(_LONG_MOVES, found[odd], power)
        rest, power = rest >> 1, power + 1
    return found ^ last


def _word_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC of every slice of the bytes; short ones advance together, byte by byte."""
    found = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    active = np.flatnonzero(lengths <= _SHORT)
    for i in range(_SHORT):
        active = active[lengths[active] > i]
        if not len(active):
            break
        state = found[active]
        found[active] = _STEP[(state ^ data[starts[active] + i]) & 255] ^ (state >> np.uint32(8))
    found = ~found
    for i in np.flatnonzero(lengths > _SHORT):
        found[i] = zlib.crc32(data[starts[i]:starts[i] + lengths[i]])
    return found


def feature_buckets(texts: pa.Array, crossing: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(buckets, n_features, n_words)``: the buckets of all features, text after text, and how many each text has.

    With ``crossing``, only the features that begin and end in different lines.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    data = WORD_BYTES[raw]
    inside = np.concatenate(([False], data > 0, [False]))
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    lengths = np.flatnonzero(inside[:-1] & (~inside[1:] | cut)) - starts
    owner = np.searchsorted(bounds, starts, "right") - 1
    line = np.cumsum(raw == 10)[starts] if crossing else owner
    runs = []
    for size in range(1, LONGEST_RUN + 1):
        first = np.arange(max(0, len(starts) - size + 1))
        last = first + size - 1
        runs.append(first[(owner[first] == owner[last]) & ((line[first] != line[last]) | (not crossing))])
    used = np.zeros(len(starts), bool)
    for size, first in enumerate(runs, 1):
        for i in range(size):
            used[first + i] = True
    words = np.zeros(len(starts), np.uint32)
    words[used] = _word_crcs(data, starts[used], lengths[used])
    found = []
    for size, first in enumerate(runs, 1):
        crcs = words[first]
        for i in range(1, size):
            crcs = _append(_one_byte_on(crcs) ^ _BLANK, words[first + i], lengths[first + i])
        found.append((crcs % BUCKETS).astype(np.uint16))
    owners = owner[np.concatenate(runs)]
    order = np.argsort(owners, kind="stable")
    return (np.concatenate(found)[order], np.bincount(owners, minlength=len(texts)),
            np.bincount(owner, minlength=len(texts)))


def _packed(buckets: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary value per text, two bytes a feature."""
    ends = np.concatenate(([0], 2 * np.cumsum(sizes))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(buckets.tobytes())])


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(buckets, bounds)`` of a column of packed features."""
    column = column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return values.view(np.uint16), (bounds - bounds[0]) // 2


def _line_key(line: str) -> bytes:
    return hashlib.blake2b(line.encode(), digest_size=16).digest()


def distinct_lines(docs: DataFrame) -> DataFrame:
    """``(line, times, features)``: key, occurrences and packed features of every distinct line."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in text_slices(batch.column("text")):
                buckets, sizes, _ = feature_buckets(texts)
                keys = pa.array(map(_line_key, texts.to_pylist()), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [keys, batch.column("times").slice(first, len(texts)), _packed(buckets, sizes)],
                    names=["line", "times", "features"])
                first += len(texts)

    lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).where("text <> ''")
    return (lines.groupBy("text").agg(F.count("*").alias("times"))
            .mapInArrow(describe, "line binary, times long, features binary"))


def cut_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, times, features, lines)`` of every row: features across lines, and its lines with their numbers."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in text_slices(batch.column("text")):
                buckets, sizes, n_words = feature_buckets(texts, crossing=True)
                lines = [[{"line": _line_key(line), "n": n} for line, n in Counter((t or "").split("\n")).items() if line]
                         for t in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(n_words, pa.int64()),
                     pa.array(np.ones(len(texts), np.int64)), _packed(buckets, sizes),
                     pa.array(lines, pa.list_(pa.struct([("line", pa.binary()), ("n", pa.int64())])))],
                    names=["doc_id", "n_words", "times", "features", "lines"])
                first += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_words long, times long, features binary, lines array<struct<line: binary, n: long>>")


def bucket_counts(*parts: DataFrame) -> list[int]:
    """How many features each bucket holds, over ``(times, features)`` rows; only BUCKETS sums reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            buckets, bounds = _unpacked(batch.column("features"))
            times = np.repeat(batch.column("times").to_numpy(), np.diff(bounds))
            total += np.bincount(buckets, times, BUCKETS).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = [0] * BUCKETS
    for part in parts:
        sums = part.select("times", "features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
        for bucket, n in sums.collect():
            counts[bucket] += n
    return counts


def bucket_gains(raw: list[int], target: list[int]) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    total, wanted = sum(raw) + BUCKETS, sum(target) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * total / ((s + 1) * wanted))) for s, t in zip(raw, target)], np.int64)


def _weighed(part: DataFrame, keep: list[str], gains: np.ndarray) -> DataFrame:
    """The kept columns with ``weight`` and ``n_features`` of the packed features."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, bounds = _unpacked(batch.column("features"))
            sums = np.concatenate(([0], np.cumsum(gains[buckets])))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), pa.array(sums[bounds[1:]] - sums[bounds[:-1]]), pa.array(np.diff(bounds))],
                names=[*keep, "weight", "n_features"])

    kinds = [f"{c} {part.schema[c].dataType.simpleString()}" for c in keep]
    return part.select(*keep, "features").mapInArrow(weigh, ", ".join([*kinds, "weight long, n_features long"]))


def weigh_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of every row of ``docs(doc_id, text)`` against ``target(text)``."""
    lines = staged(distinct_lines(docs), "distinct-lines")
    cut = staged(cut_documents(docs).withColumn("row", F.monotonically_increasing_id()), "cut-documents")
    wanted = target.select(F.lit(0).alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(lines, cut), bucket_counts(distinct_lines(wanted), cut_documents(wanted)))

    held = cut.select("row", F.inline("lines")).join(_weighed(lines, ["line"], gains), "line")
    by_line = held.select("row", F.lit(None).cast(cut.schema["doc_id"].dataType).alias("doc_id"), F.lit(0).alias("n_words"),
                          (F.col("n") * F.col("weight")).alias("weight"), (F.col("n") * F.col("n_features")).alias("n_features"))
    across = _weighed(cut, ["row", "doc_id", "n_words"], gains)
    # One row of a document comes from ``across`` and holds its id.
    return (across.unionByName(by_line).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), *(F.sum(c).alias(c) for c in ("n_words", "n_features", "weight")))
            .drop("row"))


def numbered(df: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """The rows with ``place`` (from 1) in the given order, and their number.

    Rows are dealt to tasks by range and sorted there.  Only the row count
    of each task reaches the driver, to number the rows across tasks.
    """
    placed = staged(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "ordered-rows")
    # The id holds the task's number above 33 bits of the row's number in the task.
    task = F.shiftright("place", 33)
    sizes = sorted(placed.groupBy(task.alias("task")).count().collect())
    before, total = [], 0
    for number, size in sizes:
        before.append((number, total))
        total += size
    offsets = df.sparkSession.createDataFrame(before, "task long, before long")
    return (placed.withColumn("task", task).join(F.broadcast(offsets), "task")
            .withColumn("place", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1)
            .drop("task", "before")), total


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of every document; the drawn ones have a rank.

    ``percent`` of the documents with at least ``least_words`` words are
    drawn, highest score first, equal scores by id.  A missing or empty text
    has no features and weight 0.  Rows without an id have no score and are
    never drawn nor counted; repeated rows count, and are drawn, one by one.
    """
    luck = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    chance = (luck.cast("double") + 0.5) / float(1 << 32)
    scored = staged(weigh_documents(docs, target).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scored-documents")
    may_be_drawn = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    ordered, total = numbered(scored.where(may_be_drawn).withColumn("below", -F.col("score")), "below", "doc_id")
    ranked = ordered.withColumn("rank", F.when(F.col("place") <= percent * total // 100, F.col("place")))
    rest = scored.where(~may_be_drawn).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).union(rest.select(columns))


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents drawn to resemble the stored benchmark."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
