"""Language identification by nearest centroid.

Texts become TF-IDF vectors of hashed letter n-grams (one to three
letters, a word boundary counting as a letter), scaled to unit length.
The labelled vectors of every language are clustered by cosine, so that a
language written in several manners gets several centroids.  A text takes
the language of the centroid with the greatest cosine, and is rejected
when it is farther from it than nearly all labelled texts of that language
that the centroid was not fitted on.

The model is fitted on at most ``sample_per_language`` documents of each
language, chosen by a hash of their ids; predictions read whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read_table, staged, with_fields

CELLS = 1 << 12
MAX_LANGUAGES = 500
UNDETERMINED = "und"
# Every so many-th sampled document of a language sets thresholds instead of
# centroids, which takes this many of them; the share of them that may be rejected.
SET_ASIDE, LEAST_SET_ASIDE, REJECTED_SHARE = 4, 20, 0.01
HELD_OUT = "crc32(cast(doc_id as string)) % 4 = 2"


@lru_cache(1)
def _letters() -> np.ndarray:
    """The code of every character: that of its lower-case letter, or 0 if it is none."""
    codes = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            codes[code] = ord(chr(code).lower()[0])
    return codes


def count_grams(text: str | None) -> np.ndarray | None:
    """How often letter n-grams fall into each cell; None for a text without letters."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate(([0], _letters()[codes], [0])).astype(np.uint32)
    # Runs of other characters are one boundary.
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    if len(codes) < 3:
        return None
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + one[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + one[2:]
    cells = np.concatenate((one[codes != 0], two, three))
    return np.bincount((cells >> np.uint32(20)).astype(np.int64), minlength=CELLS)


class CentroidModel:
    """Centroids of each language over weighted n-gram cells, each with the least cosine of its own texts."""

    def __init__(self, weights: np.ndarray, centroids: np.ndarray, languages: list[str], least: list[float]):
        self.weights, self.centroids, self.languages, self.least = weights, centroids, languages, least

    def vector(self, counts: np.ndarray) -> np.ndarray:
        found = np.log1p(counts) * self.weights
        return found / max(np.linalg.norm(found), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """The nearest language, its cosine and the least one it accepts; ``("und", 0, 0)`` without letters."""
        counts = count_grams(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        near = self.centroids @ self.vector(counts)
        best = int(near.argmax())
        return self.languages[best], float(min(1.0, max(0.0, near[best]))), self.least[best]


def _cluster(vectors: np.ndarray, clusters: int, passes: int = 10) -> np.ndarray:
    """Spherical k-means, started from vectors that are far from those taken before."""
    chosen = [0]
    while len(chosen) < min(clusters, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(passes):
        near = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[near == k].sum(axis=0) if (near == k).any() else centroids[k]
                         for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def _proven(centroids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The centroids that several of ``vectors``, texts not fitted on, are nearest to.

    The others stand for single strays, often texts with a wrong label.
    A language with few such texts keeps all its centroids.
    """
    if len(vectors) < LEAST_SET_ASIDE:
        return centroids
    sizes = np.bincount((vectors @ centroids.T).argmax(axis=1), minlength=len(centroids))
    return centroids[sizes >= min(2, sizes.max())]


def _least_cosines(centroids: np.ndarray, vectors: np.ndarray) -> list[float]:
    """The cosine that nearly all of ``vectors``, texts not fitted on, reach at each centroid.

    A centroid that few of them are nearest to takes that of the whole
    language, and a language with few of them accepts everything.
    """
    if len(vectors) < LEAST_SET_ASIDE:
        return [0.0] * len(centroids)
    near = vectors @ centroids.T
    best, cosines = near.argmax(axis=1), near.max(axis=1)
    own = [cosines[best == k] for k in range(len(centroids))]
    return [float(np.quantile(c if len(c) >= LEAST_SET_ASIDE else cosines, REJECTED_SHARE)) for c in own]


def fit_language_model(labelled: DataFrame, sample_per_language: int = 400, clusters: int = 4) -> CentroidModel:
    """Fit on ``labelled(doc_id, text, lang)``; rows without a text, letters or a language do not count.

    Every language is fitted in a task of its own on its sampled documents.
    Only the numbers of documents per n-gram cell and the finished centroids
    reach the driver.  The MAX_LANGUAGES most frequent languages are learnt.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = (labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES)
             .withColumn("share", sample_per_language / F.col("count")))
    spread = F.expr("pmod(xxhash64(doc_id, 'language sample'), 1000003) / 1000003.0")
    sample = labelled.join(F.broadcast(sizes), "lang").where(spread < F.col("share")).select("lang", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_grams(t) for t in batch.column("text").to_pylist()]
            cells = [None if x is None else x.astype(np.int32).tobytes() for x in found]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(cells, pa.binary())],
                                             names=["lang", "cells"])

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The place after the last cell holds the number of documents.
        held = np.zeros(CELLS + 1, np.int64)
        for batch in batches:
            for cells in batch.column("cells").to_pylist():
                held += np.append(np.frombuffer(cells, np.int32) > 0, True)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CELLS + 1)), pa.array(held)], names=["cell", "n"])

    counted = staged(sample.mapInArrow(describe, "lang string, cells binary").where("cells is not null"), "language-samples")
    held = np.zeros(CELLS + 1)
    for cell, n in counted.select("cells").mapInArrow(count_documents, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        held[cell] = n
    model = CentroidModel(np.log((1 + held[-1]) / (1 + held[:-1])) + 1, np.zeros((0, CELLS)), [], [])

    def fit(table: pa.Table) -> pa.Table:
        counts = sorted(table["cells"].to_pylist())
        vectors = np.array([model.vector(np.frombuffer(c, np.int32)) for c in counts])
        aside = np.arange(len(vectors)) % SET_ASIDE == SET_ASIDE - 1
        own = _proven(_cluster(vectors[~aside], clusters), vectors[aside])
        return pa.table({"lang": [table["lang"][0].as_py()] * len(own), "number": pa.array(range(len(own)), pa.int32()),
                         "centroid": [c.tobytes() for c in own], "least": _least_cosines(own, vectors[aside])})

    fitted = (counted.groupBy("lang").applyInArrow(fit, "lang string, number int, centroid binary, least double")
              .collect())
    fitted.sort(key=lambda r: (r["lang"], r["number"]))
    if fitted:
        model.centroids = np.array([np.frombuffer(r["centroid"]) for r in fitted])
        model.languages, model.least = [r["lang"] for r in fitted], [r["least"] for r in fitted]
    return model


def identify_languages(docs: DataFrame, model: CentroidModel, least_cosine: float = 0.05) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``score`` (the cosine) and ``lang_rejected``.

    A text that is missing or has no letter is ``und`` with score 0 and is
    rejected; so is one whose best cosine is below ``least_cosine`` or below
    what the model accepts there, which keeps its nearest language.  Columns of ``docs`` with these names are
    replaced; rows are neither dropped nor merged.
    """
    names = ["lang_pred", "score", "lang_rejected"]

    @F.pandas_udf("lang_pred string, score double, lang_rejected boolean")
    def predict(texts):
        import pandas as pd
        found = map(model.predict, texts)
        return pd.DataFrame([(lang, score, lang == UNDETERMINED or score < max(least, least_cosine))
                             for lang, score, least in found], columns=names)

    return with_fields(docs, predict("text"), names)


def keep_known_languages(docs: DataFrame, least_cosine: float = 0.05) -> DataFrame:
    """The documents that belong to one of the languages they are labelled with."""
    model = fit_language_model(docs)
    judged = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model, least_cosine)
    return judged.where("not lang_rejected").select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every stored document, learnt from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(f"not ({HELD_OUT})"))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score", "lang_rejected"))
