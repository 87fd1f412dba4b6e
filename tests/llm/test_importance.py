import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import importance

TEXT = st.text(st.sampled_from("aB1 é\n.漢_\0zZ"), max_size=60) | st.integers(50, 300).map(lambda n: "q" * n + " b\nc " + "é" * n)


def plain_features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def buckets(features):
    return [zlib.crc32(f.encode()) % 10_000 for f in features]


def expected(docs, target, percent=5):
    """Every value by its definition, one text at a time."""
    found = {i: plain_features(t) for i, t in docs}
    raw = Counter(b for _, f in found.values() for b in buckets(f))
    wanted = Counter(b for t in target for b in buckets(plain_features(t)[1]))
    total, all_wanted = raw.total() + 10_000, wanted.total() + 10_000
    rows = {}
    for i, (n_words, features) in found.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * total / ((raw[b] + 1) * all_wanted))) for b in buckets(features))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words]
    order = sorted((i for i in rows if rows[i][4] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(order[:percent * len(order) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r[:4]) for i, r in rows.items()}


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT | st.none(), min_size=1, max_size=6))
def test_features_of_lines_and_across_lines(texts):
    whole, sizes, n_words = importance.feature_buckets(pa.array(texts, pa.string()))
    across, more, _ = importance.feature_buckets(pa.array(texts, pa.string()), crossing=True)
    for i, text in enumerate(texts):
        count, features = plain_features(text)
        assert n_words[i] == count
        assert Counter(whole[sizes[:i].sum():sizes[:i + 1].sum()].tolist()) == Counter(buckets(features))
        in_lines = Counter(b for line in (text or "").split("\n") for b in buckets(plain_features(line)[1]))
        assert in_lines + Counter(across[more[:i].sum():more[:i + 1].sum()].tolist()) == Counter(buckets(features))


def test_stored_documents(spark, sf_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{sf_dir}/benchmark.parquet").collect()]
    found = importance.document_importance(spark, sf_dir).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected(docs, target) and len(found) == len(docs)


def test_odd_rows(spark):
    text = "one line that repeats\n" * 8 + "and a last one"
    rows = [(1, text, "x"), (1, text, "x"), (2, None, "x"), (3, "", None), (None, text, "x"), (4, "\n.\n", "x"), (5, "w " * 60_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string")
    target = spark.createDataFrame([("one line",), (None,)], "text string")
    found = importance.resample(docs, target, percent=100).collect()
    n = len(plain_features(text)[1])
    assert sorted((r.doc_id or 0, r.n_features, r["rank"] is not None) for r in found) == [
        (0, n, False), (1, n, True), (1, n, True), (2, 0, False), (3, 0, False), (4, 0, False), (5, 179_997, True)]
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert importance.resample(docs.limit(0), target).count() == 0
    assert importance.resample(docs, target.limit(0)).count() == len(rows)
