import os

from tokenizers import Tokenizer

from shelfwise.llm import token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["", " ", "it's  I'll 'S", "a\tb\n\n c\r\n", "<|endoftext|> x<|endoftext|>", "漢字 🙂", "\x00\x85\x1c a", "x²½ ª",
       "y" * 20_000, "word " * 20_000, " nbsp ", "ǅ ʰ", "12,345.6 --- ...!!"]


def test_equal_to_the_library(spark, sf_dir):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(FOLDER, name)
        library = Tokenizer.from_file(path)
        rows = [(i, t, "x") for i, t in enumerate([*ODD, None, "twice", "twice"])]
        docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes string")
        found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit)
                 for r in token_counts.count_tokens(docs, path).collect()}
        for i, text, _ in rows:
            n = len(library.encode(text or "", add_special_tokens=False).ids)
            assert found[i] == (len((text or "").encode()), n, n > 512), text
        assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_web_text_is_counted_by_piece():
    """Quotes, dashes, other scripts and emoji need no encoding of the whole text; very new letters do."""
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    texts = ["“It’s” – he said — fine…", "Привет, мир! Ёлка", "漢字とかな 12月", "नमस्ते दुनिया", "مرحبا بالعالم", "🙂👍🏽 ok", "a\u2003b\u3000\u3000c\xa0",
             "\x1c \x85x\x0b", "".join(chr(i) for i in range(0x20, 0x500)), " ".join(chr(i) for i in range(0x2000, 0x3100))]
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    whole = []
    counter.count_whole = lambda found: whole.extend(found) or [0]
    assert [counter.count(t) for t in texts[:-2]] == want[:-2] and not whole
    del counter.count_whole
    assert [counter.count(t) for t in texts] == want
    new = "x\U000323B0 \uA7CE1 a\u0378"
    assert not counter.can_cut(new) and counter.count(new) == len(library.encode(new, add_special_tokens=False).ids)


def test_stored_documents(spark, sf_dir):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    want = dict(zip((r.doc_id for r in rows), (len(e.ids) for e in library.encode_batch(
        [r.text or "" for r in rows], add_special_tokens=False))))
    assert {r.doc_id: r.n_tokens for r in token_counts.document_token_counts(spark, sf_dir).collect()} == want
