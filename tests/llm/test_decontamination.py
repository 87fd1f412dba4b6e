import re

from shelfwise.llm import decontamination

ITEMS = [(1, "Yesterday the baker Tom sold 12 loaves and then Tom sold 30 more loaves. How many loaves did Tom sell?"),
         (2, "A train drives 120 km in 2 hours and then waits 15 minutes at the old station near Berlin."),
         (3, "small rivers flow down"), (4, ""), (5, None), (6, "42")]
# Invented documents: exact, re-parameterised, inconsistent and unrelated ones.
DOCS = [
    (10, "Intro words. " + ITEMS[0][1] + " The end."),
    (11, "So yesterday the baker Ann sold 7 loaves and then Ann sold 9 more loaves. How many loaves did Ann sell?"),
    (12, "So yesterday the baker Ann sold 7 loaves and then Bob sold 9 more loaves. How many loaves did Eve sell?"),
    (13, "A train drives 80 miles in 3 days and then waits 55 seconds at the old station near Madrid."),
    (14, "Where small rivers flow down there is grass"), (15, "rivers flow down"), (16, None), (17, ""),
    (18, "word " * 5000 + ITEMS[1][1].upper()), (10, "unrelated text under a repeated id"), (None, ITEMS[0][1]),
]


def test_finds_exact_and_reparameterised_items(spark):
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, item string")
    bench = spark.createDataFrame([(*i, 0) for i in ITEMS] + [(*ITEMS[0], 0)], "item_id long, text string, hash int")
    found = {(r.doc_id, r.item_id): r.reparameterised
             for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(10, 1): False, (11, 1): True, (13, 2): True, (14, 3): False, (18, 2): False}
    kept = decontamination.drop_leaks(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 12, 15, 16, 17]


def test_added_words_and_longer_names(spark):
    item = ("Yesterday the baker sold many loaves to the farmer and then Tom carried a heavy basket over the old bridge "
            "into the quiet village where nobody had eaten fresh bread since the long cold winter began last year")
    texts = [item.replace("Tom", "Mary Ann"), item.replace("heavy basket", "very heavy basket"), item.replace(" heavy", ""),
             item.replace("carried a heavy basket over", "word " * 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: (r.share, r.reparameterised) for r in decontamination.find_leaks(docs, bench).collect()}
    assert found.keys() == {0, 1, 2} and found[0] == (1.0, True) and not found[1][1] and not found[2][1]


def test_numbers_may_coincide(spark):
    item = "The old farmer puts {} apples and {} pears into the basket and carries them home. How many pieces of fruit are there?"
    docs = spark.createDataFrame([(1, item.format(4, 4)), (2, item.format(3, 5))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item.format(3, 5)), (2, item.format(2, 2))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.reparameterised for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(1, 1): True, (1, 2): True, (2, 1): False, (2, 2): True}


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_leaks(docs, none).count() == 0
    assert decontamination.find_leaks(docs.limit(0), spark.createDataFrame(ITEMS, none.schema)).count() == 0


def test_every_whole_item_in_the_stored_documents_is_found(spark, sf_dir):
    def plain(text):
        return " " + " ".join(re.findall(r"\w+", (text or "").lower())) + " "
    docs = {r.doc_id: plain(r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    items = {r.item_id: plain(r.text) for r in spark.read.parquet(f"{sf_dir}/benchmark.parquet").collect()}
    want = {(d, i) for i, item in items.items() for d, text in docs.items() if item in text}
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(spark, sf_dir).collect()}
    assert want and found == want


def test_long_runs_of_names_and_numbers(spark):
    item = ITEMS[0][1]
    texts = ["x " + "Anna " * 200_000 + item, "1," * 200_000 + "1 " + item, "Anna. " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()} == {(0, 1), (1, 1)}


def test_names_that_begin_sentences(spark):
    item = ("Tom has 5 red marbles. Ann gives 3 of them to Tom. Tom loses 2 on the way. Ann finds 4 more. "
            "How many marbles does Tom have?")
    docs = spark.createDataFrame([(1, "Try it. " + item.replace("Tom", "Omar").replace("Ann", "Lea"))], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.reparameterised for r in decontamination.find_leaks(docs, bench).collect()] == [True]


def test_short_items_are_found_as_written(spark):
    bench = spark.createDataFrame([(1, "What is 17 plus 25?"), (2, "中国的首都是哪里？"), (3, "Why?"), (4, "1 2 3")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "Ask: what is 17 plus 25? Now."), (2, "What is 18 plus 25?"), (3, "问：中国的首都是哪里？"),
                                  (4, "Why? 1 2 3"), (5, "what is 17 or 25 plus")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()} == {(1, 1), (3, 2)}
