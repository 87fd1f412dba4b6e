from shelfwise.llm import quality_model


def test_agrees_with_labels_it_never_saw(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = quality_model.document_quality_scores(spark, sf_dir).join(labels, "doc_id").collect()
    clean = [r.kept for r in rows if r.quality == 1]
    junk = [r.kept for r in rows if r.quality == 0]
    assert sum(clean) >= 0.97 * len(clean) and sum(junk) <= 0.3 * len(junk), (sum(clean), len(clean), sum(junk), len(junk))
    assert all(0 <= r.quality_score <= 1 for r in rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "a b", "x"), (2, "", "x")],
                                 "doc_id long, text string, votes string")
    assert quality_model.score_quality(docs, quality_model.fit_quality_model(docs)).count() == 4
    assert quality_model.score_quality(docs.limit(0), quality_model.fit_quality_model(docs.limit(0))).count() == 0


def test_probabilities_follow_the_reliable_labellers():
    # Labellers 0 and 1 agree; labeller 2 votes at random.
    junk, clean = quality_model.JUNK, quality_model.CLEAN
    counts = {a + 3 * a + 9 * b: n for a, n in ((junk, 100), (clean, 900)) for b in (junk, clean)}
    found = quality_model.junk_probabilities(counts)
    assert all((p > 0.9) == (votes % 3 == junk) for votes, p in found.items())
