import pytest
from sentencepiece import SentencePieceProcessor

from shelfwise.llm import sentencepiece_encoding as spe

ODD = ["", " ", "  two  blanks  ", "a\tb\n\nc ", "é ñ ß 漢字 🙂́", "▁ marker", "<s> </s> <unk> <0x41>",
       "x" * 20_000, "word " * 30_000, "\x00\x7f", "ﬁ Ａ ½"]


@pytest.fixture(scope="module")
def codec():
    return spe.Codec(spe.default_model())


def test_same_ids_as_the_library(codec, spark, sf_dir):
    library = SentencePieceProcessor(model_file=spe.default_model())
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("text").collect()]
    for text in texts:
        ids = codec.encode(text)
        assert ids == library.encode(text)
        if "▁" not in text:
            assert codec.decode(ids) == text


def test_frames(spark):
    rows = [(1, "two words", "a"), (2, None, None), (2, None, None), (3, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    found = spe.decode_documents(spe.encode_documents(docs, spe.default_model()), spe.default_model())
    assert sorted((r.doc_id, r.n_tokens > 0, r.decoded) for r in found.collect()) == [
        (1, True, "two words"), (2, False, ""), (2, False, ""), (3, False, "")]
    assert spe.encode_documents(docs.limit(0), spe.default_model()).count() == 0


def test_other_models_are_refused():
    with pytest.raises(ValueError):
        spe.read_model(b"")
