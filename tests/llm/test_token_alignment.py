import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwise.llm import token_alignment

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [None, "", " ", "  two  blanks  ", "\n\n a\n b \n", "<|endoftext|> <s> x</s>", "漢字 🙂 naïve", "a▁b", "\x00\x85\x1c a", "tab\t x",
       "y" * 20_000, "word " * 20_000, " nbsp\xa0 \xa0x \u180e \u200b y", "it's I'll", "aaaaaaa aaaaa bbbbbbbbb", "---- ...!!", "twice", "twice"]


def expected(texts):
    """Every value by its definition, from the tokens of whole texts."""
    first, second = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    plain = token_alignment.byte_of_character()
    rows, held = [], Counter()
    for text in texts:
        ours = first.encode(" " + text, add_special_tokens=False) if text else None
        a = list(zip(ours.ids, [bytes(plain[c] for c in t) for t in ours.tokens])) if text else []
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text)] if text else []
        whole = [b"".join(p for _, p in side) for side in (a, b)]
        if not text or whole != [(" " + text).encode()] * 2:
            rows.append(([], [], []))
            continue
        ends = [[len(b"".join(p for _, p in side[:1]))] for side in (a, b)]
        for side, end in zip((a, b), ends):
            for _, p in side[1:]:
                end.append(end[-1] + len(p))
        groups = {e: ([], []) for e in sorted(set(ends[0]) & set(ends[1]))}
        for k, side in enumerate((a, b)):
            common = iter(groups)
            e = next(common)
            for (i, _), end in zip(side, ends[k]):
                while end > e:
                    e = next(common)
                groups[e][k].append(i)
        links = [(x, y) for xs, ys in groups.values() for x in xs for y in ys]
        held.update(set(links))
        rows.append((a, b, [*groups.values()], links))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    found = []
    for a, b, groups, *links in rows:
        links = links[0] if links else []
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        found.append((len(a), len(b), len(groups), len(links), sum(held[p] == best[p[0]] for p in links),
                      sum(held[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return found


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, same string")
    want = dict(enumerate(expected(ODD)))
    for most in (token_alignment.FREQUENT_PAIRS, 5, 0):
        found = {r[0]: tuple(r)[1:] for r in token_alignment.compare_tokenizers(docs, FIRST, SECOND, most).collect()}
        for i, text in enumerate(ODD):
            assert found[i] == want[i], (most, text and text[:40])
    assert token_alignment.compare_tokenizers(docs.limit(0), FIRST, SECOND).count() == 0


def test_a_full_cache_changes_nothing():
    small, large = token_alignment.Aligner(FIRST, SECOND, 1), token_alignment.Aligner(FIRST, SECOND)
    for text in ODD * 2:
        assert next(small.align_all([text]))[0] == next(large.align_all([text]))[0]


def test_stored_documents(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    found = {r[0]: tuple(r)[1:] for r in token_alignment.document_token_links(spark, sf_dir).collect()}
    assert found == dict(zip((r.doc_id for r in rows), expected([r.text for r in rows])))
