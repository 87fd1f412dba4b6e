"""From raw documents to tokens of a clean training corpus.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; the
next stage gets it written and read again, so a lost executor never
repeats an earlier stage.  All but the last return the columns of
``documents``:

1. documents in none of the known languages go;
2. of each group of near duplicates one document stays;
3. documents that hold a benchmark question go;
4. credentials inside texts are replaced by marks;
5. the texts become token ids.

Documents without a text or letters go in the first stage.  Of rows that
repeat an id and its text one stays; rows that share an id but not their
text are different documents.  Rows without an id are kept like others,
though never compared with them.  Where several documents are alike, the one
with the least id stays.  An empty table gives an empty result.

Every stage limits the bytes of text that a Python worker gets at a time,
for the rest of the session unless it has such a limit.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import decontamination, languages, near_duplicates, secrets, sentencepiece_encoding
from shelfwise.llm.tables import limit_batches, read_table, staged

# Workers that encoded texts serve the other stages too, with these encoded words in memory.
KEPT_BYTES = 24 << 20
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage, with whole texts sent to Python workers few at a time."""
    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        limit_batches(spark)
        return stage(spark, docs, folder)
    return limited


@in_small_batches
def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return languages.keep_known_languages(docs)


@in_small_batches
def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


@in_small_batches
def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


@in_small_batches
def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return secrets.redact_secrets(docs)


@in_small_batches
def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    model = sentencepiece_encoding.default_model()
    return sentencepiece_encoding.encode_documents(docs, model, kept_bytes=KEPT_BYTES).drop("text")


STAGES = [
    ("language ID", known_languages),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", without_secrets),
    ("SentencePiece encoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = staged(stage(spark, docs, folder), f"pipeline-{number}")
    return docs
