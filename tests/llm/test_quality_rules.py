import re
from collections import Counter

from shelfwise.llm import quality_rules

TEXTS = ["", None, " \n\t ", "one", "a b c a b c", "x y\nx y\n\n \nx y", "é#é *$ %&|<>", "the same line\nthe same line\n" * 40,
         "A\x0bB\x1cC D\x85E a\rb", "tail \n", " ".join(f"w{i}" for i in range(60_000)), "a a a a", "a a a", "SHOUTING AGAIN " * 30,
         "a b c d a b c"]


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measurements(spark, sf_dir):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS + ["twice"])] + [(len(TEXTS), "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    stored = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    for frame in (docs, stored):
        want = {r.doc_id: by_hand(r.text) for r in frame.collect()}
        found = quality_rules.rule_ledger(frame).collect()
        assert {r.doc_id: tuple(r[1:6]) for r in found} == want and len(found) == frame.count()
    assert quality_rules.rule_ledger(docs.limit(0)).count() == 0


def test_verdicts_keep_clean_documents(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    found = quality_rules.document_quality(spark, sf_dir).join(labels, "doc_id").collect()
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    clean = [r for r in found if r.quality == 1 and not r.base_failed]
    junk = [r for r in found if r.quality == 0]
    assert sum(r.kept for r in clean) >= 0.98 * len(clean)
    assert sum(not r.kept for r in junk) >= 0.8 * len(junk)


def test_ablation(spark):
    ledger = spark.createDataFrame([(0,), (1,), (3,), (3,), (4,), (6,)], "failed int")
    found = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(ledger, "base-1").collect()}
    assert found == {"few_words": (3, 1), "repeated_words": (3, 1)}
