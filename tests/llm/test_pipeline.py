"""The corpus pipeline from end to end, on documents made up for the test."""

import pyarrow as pa
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = "the quiet river runs under an old stone bridge where children throw small flat pebbles into cold clear water".split()
QUESTION = "A farmer sells 12 baskets of red apples at the market and keeps 3 baskets for the winter. How many baskets did he have?"


def prose(seed):
    return " ".join(WORDS[(seed * 7 + i * (seed + 1)) % len(WORDS)] + ("s" * (i % 3)) for i in range(60))


def write(spark, folder, docs):
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, t, "en", "made up", len(t) if t else None) for i, t in docs]
    spark.createDataFrame(rows, kind).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_odd_rows(spark, scratch):
    docs = [(1, prose(1)), (2, prose(1)), (3, prose(3)), (3, prose(3)), (3, prose(4)), (5, None), (6, ""), (7, "123 !"),
            (8, prose(5) + " " + QUESTION), (9, prose(8) + " password: hunter2hunter2"), (None, prose(9)), (10, prose(10) * 300)]
    write(spark, scratch, docs)
    found = corpus_pipeline.run(spark, scratch).collect()
    assert sorted((r.doc_id or 0) for r in found) == [0, 1, 3, 3, 9, 10]
    assert len({tuple(r.token_ids) for r in found if r.doc_id == 3}) == 2
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in found)


def test_an_empty_table(spark, scratch):
    write(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_workers_get_few_long_texts_at_a_time(spark, scratch, number):
    write(spark, scratch, [(1, prose(1)), (2, prose(3))])
    session = spark.newSession()
    docs = session.read.parquet(f"{scratch}/documents.parquet")
    corpus_pipeline.STAGES[number][1](session, docs, scratch)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    texts = session.range(0, 2000, 1, 1).selectExpr("repeat('long text ', 1000) text")
    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 20_000_000 > 4 * max(found)
