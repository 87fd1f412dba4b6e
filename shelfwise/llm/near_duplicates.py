"""Near-duplicate documents: an exact similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets
reaches a threshold.  The join follows the prefix-filtering family:

* documents with equal sets are one vertex, so copies never meet as pairs;
* shingles are ordered rare first, by a count table over all documents,
  and only the first few of each set can be the first common one of a
  linked pair, so only those are joined;
* a candidate pair must pass the length filter, the positional filter
  (what may still follow the common shingle) and a suffix filter (parity
  bitmaps of both sets bound how many shingles they differ in);
* what is left is verified once per pair on the whole sets.

A large group of near copies shares its rare shingles.  There every
document first meets two members per shingle; the members so linked
form components, and only pairs from different components are searched
in full afterwards.  No pair is capped away: the second search covers all
that the first left open.

Sets and shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.shingles import shingle_sets, text_slices
from shelfwise.llm.tables import FILTER_CELLS, bucketed, cut_lineage, read_table, staged

# Cells of the shingle count table that decides which shingles are rare.
COUNT_CELLS = 1 << 16
SIGNATURE = [f"bits{i}" for i in range(4)]


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit id of a whole set."""
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)


def _parities(shingles: np.ndarray, cells: int) -> bytes:
    """One bit per cell: whether an odd number of shingles falls into it."""
    spots = (shingles & np.uint64(cells - 1)).astype(np.int64)
    return np.packbits((np.bincount(spots, minlength=cells) & 1).astype(np.uint8)).tobytes()


def _least_difference(x: bytes, y: bytes) -> int:
    """A lower bound, from their parity bits, on how many shingles two sets differ in."""
    x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    while len(x) != len(y):
        long, short = (x, y) if len(x) > len(y) else (y, x)
        x, y = long[:len(long) // 2] ^ long[len(long) // 2:], short
    return int(np.bitwise_count(x ^ y).sum())


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, set_id, n, bits0..bits3, parities)`` of every row; no set id without words.

    ``parities`` has one to two bits per shingle; the four ``bits`` columns
    hold a bitmap of 256 cells that SQL can compare.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, bits, parities = [], [], [], []
            for found in shingle_sets(batch.column("text"), width):
                ids.append(_set_id(found) if len(found) else None)
                sizes.append(len(found))
                bits.append(np.frombuffer(_parities(found, 256), np.int64))
                parities.append(_parities(found, max(256, 1 << len(found).bit_length())))
            words = np.array(bits, np.int64).reshape(len(ids), 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 *(pa.array(words[:, i]) for i in range(4)), pa.array(parities, pa.binary())],
                names=["doc_id", "set_id", "n", *SIGNATURE, "parities"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    bits = ", ".join(f"{b} long" for b in SIGNATURE)
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, set_id long, n long, {bits}, parities binary")


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all documents fall into each cell of a fixed-size table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(COUNT_CELLS, np.int64)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                spots = np.concatenate(list(shingle_sets(part, width))) % np.uint64(COUNT_CELLS)
                cells += np.bincount(spots.astype(np.int64), minlength=COUNT_CELLS)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], names=["cell", "n"])

    totals = (docs.select("text").mapInArrow(count, "cell long, n long")
              .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(COUNT_CELLS, np.int64)
    counts[totals["cell"].to_numpy(np.int64)] = totals["n"].to_numpy(np.int64)
    return counts


def rare_prefixes(docs: DataFrame, width: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``(gram, set_id, place, n)``: the rarest shingles of each set, enough for the threshold.

    Copies of a document may repeat its rows.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            grams, ids, places, sizes = [], [], [], []
            for found in shingle_sets(batch.column("text"), width):
                if not len(found) or _set_id(found) in seen:
                    continue
                seen.add(_set_id(found))
                n = len(found)
                keep = n - -(-n * percent // 100) + 1
                order = np.lexsort((found, counts[(found % np.uint64(COUNT_CELLS)).astype(np.int64)]))
                grams.append(found[order[:keep]].astype(np.int64))
                ids.append(np.full(keep, _set_id(found), np.int64))
                places.append(np.arange(keep, dtype=np.int32))
                sizes.append(np.full(keep, n, np.int32))
            if grams:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in (grams, ids, places, sizes)],
                    names=["gram", "set_id", "place", "n"])

    return docs.select("text").mapInArrow(pick, "gram long, set_id long, place int, n int")


def _may_link(percent: int) -> str:
    """The length, positional and suffix filters for rows ``x`` and ``y`` that share a shingle."""
    differ = " + ".join(f"bit_count(x.{b} ^ y.{b})" for b in SIGNATURE)
    return (f"100L * least(x.n, y.n) >= {percent}L * greatest(x.n, y.n)"
            f" and {100 + percent}L * least(x.n - x.place, y.n - y.place) >= {percent}L * (x.n + y.n)"
            f" and {100 + percent}L * ({differ}) <= {100 - percent}L * (x.n + y.n)")


def _by_cell(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose id may be among ``ids`` (``left_semi``), or is surely not (``left_anti``).

    Ids are compared by hash cell, so no text is shuffled.
    """
    def cell(table: DataFrame):
        return F.pmod(F.xxhash64(table["doc_id"]), F.lit(FILTER_CELLS))

    cells = ids.select(cell(ids).alias("cell")).distinct()
    return docs.join(F.broadcast(cells), cell(docs) == cells["cell"], how)


def _shingles_of(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``(set_id, n, shingles)`` for ``nodes(set_id, n, doc_id)``, read from that document each."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column("text"), width))
            # Rows that share a doc_id may hold different texts.
            same = [len(x) > 0 and _set_id(x) == i for x, i in zip(found, batch.column("set_id").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id"), batch.column("n"), pa.array([x.tobytes() for x in found], pa.binary())],
                names=["set_id", "n", "shingles"]).filter(pa.array(same, pa.bool_()))

    # Most texts are not wanted.
    wanted = _by_cell(docs.select("doc_id", "text"), nodes, "left_semi")
    return wanted.join(nodes, "doc_id").select("set_id", "n", "text").mapInArrow(
        collect, "set_id long, n long, shingles binary")


def _linked(docs: DataFrame, pairs: DataFrame, traits: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar enough."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("total", "left", "right"))
            near = [(100 + percent) * _least_difference(x, y) <= (100 - percent) * total
                    for total, x, y in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")],
                                             names=["a", "b"]).filter(pa.array(near, pa.bool_()))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")],
                                             names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        left = table.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col(column).alias("left"))
        right = table.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col(column).alias("right"))
        return pairs.join(left, "a").join(right, "b").selectExpr("a", "b", "n_a + n_b total", "left", "right")

    near = staged(with_both(pairs, traits, "parities").mapInArrow(sift, "a long, b long"), "near-pairs")
    nodes = staged(near.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
                   .join(traits, "set_id").select("set_id", "n", "doc_id"), "pair-members")
    sets = staged(_shingles_of(docs, nodes, width), "pair-shingles")
    return cut_lineage(with_both(near, sets, "shingles").mapInArrow(verify, "a long, b long"))


def near_duplicate_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Two documents link when ``100 * common >= percent * union`` on their
    shingle sets.  ``component_id`` is the least ``doc_id`` reachable by
    links, the document itself included.  A missing text, an empty one and
    one of blanks have no shingles and stay alone.  Repeated rows give
    repeated results.  A row without a ``doc_id`` gives no group its id and
    links only through a document with the same set.  Other columns are
    ignored.
    """
    infos = staged(document_sets(docs, width), "document-sets")
    firsts = (infos.where("set_id is not null")
              .groupBy("set_id").agg(F.min("doc_id").alias("first_id")))
    traits = staged(infos.join(firsts.selectExpr("set_id", "first_id doc_id"), ["set_id", "doc_id"]), "set-traits")
    counts = shingle_counts(docs, width)
    with bucketed(rare_prefixes(docs, width, percent, counts), "gram") as prefixes:
        common = (prefixes.groupBy("gram").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"))
                  .where("a <> b").select("gram"))
        shared = staged(prefixes.join(common, "gram").distinct()
                        .join(traits.select("set_id", *SIGNATURE), "set_id"), "shared-shingles")

    filters = _may_link(percent)
    lot = F.struct(F.xxhash64("set_id", "gram"), "set_id", "n", "place", *SIGNATURE)
    heads = (shared.groupBy("gram").agg(F.min(lot).alias("low"), F.max(lot).alias("high"))
             .select("gram", F.explode(F.array("low", "high")).alias("head")).select("gram", "head.*"))
    met = (shared.alias("x").join(heads.alias("y"), F.expr(f"x.gram = y.gram and x.set_id <> y.set_id and {filters}"))
           .selectExpr("least(x.set_id, y.set_id) a", "greatest(x.set_id, y.set_id) b").distinct())
    met = staged(met, "first-pairs")
    links = _linked(docs, met, traits, width, percent)
    roots = connected_components(links)

    placed = (shared.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    apart = placed.groupBy("gram").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r <> s")
    open_rows = cut_lineage(placed.join(apart.select("gram"), "gram", "left_semi"))
    rest = staged(open_rows.alias("x").join(open_rows.alias("y"), F.expr(
        f"x.gram = y.gram and x.set_id < y.set_id and x.root <> y.root and {filters}"))
        .selectExpr("x.set_id a", "y.set_id b").distinct().join(met, ["a", "b"], "left_anti"), "late-pairs")
    if not rest.isEmpty():
        late_links = _linked(docs, rest, traits, width, percent)
        roots = connected_components(
            roots.where("node <> root").selectExpr("node a", "root b").union(late_links))

    merged = roots.withColumnRenamed("node", "set_id").join(firsts, "set_id")
    least = merged.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = (firsts
              .join(merged.join(least, "root").select("set_id", "component_id"), "set_id", "left")
              .select("set_id", F.coalesce("component_id", "first_id").alias("component_id")))
    return (infos.join(groups, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of linked ones; all columns stay.

    The one with the least id stays.  Rows that share an id but not their
    text are different documents; of rows that share both, one stays.  Rows
    without an id stay.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    named = docs.where("doc_id is not null")
    copies = (near_duplicate_components(named.select(key.alias("doc_id"), "text"), width, percent)
              .where("component_id <> doc_id").select("doc_id.*").distinct())
    copies = staged(copies, "copies")
    repeated = staged(named.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")

    def without_copies(rows: DataFrame) -> DataFrame:
        same = (rows["doc_id"] == copies["doc_id"]) & (F.xxhash64(rows["text"]) == copies["text_hash"])
        return rows.join(copies, same, "left_anti")

    # Most documents are neither copies nor repeated, and need no shuffle.
    unclear = copies.select("doc_id").union(repeated)
    single = without_copies(_by_cell(docs, unclear, "left_semi")).join(repeated, "doc_id", "left_anti")
    several = without_copies(_by_cell(docs, repeated, "left_semi")).join(repeated, "doc_id", "left_semi")
    return (_by_cell(docs, unclear, "left_anti").select(docs.columns)
            .union(single.select(docs.columns))
            .union(several.dropDuplicates(["doc_id", "text"]).select(docs.columns)))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of stored documents that share nine tenths of their three-word shingles."""
    return near_duplicate_components(read_table(spark, folder, "documents"), width=3, percent=90)
