from pyspark.sql import functions as F

from shelfwise.llm import languages


def test_held_out_accuracy(spark, sf_dir):
    found = languages.document_languages(spark, sf_dir)
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    scored = found.where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert scored[1] > 200 and scored[0] > 0.97
    assert found.where("score < 0 or score > 1 or lang_pred is null").count() == 0
    assert found.count() == truth.count()


def invented(spark):
    """Invented texts in two languages, and odd rows."""
    rows = [(i, "the cat and the dog were in the house with the bird " * (i + 1), "en", 1) for i in range(8)]
    rows += [(10 + i, "der hund und die katze waren nicht im haus und schliefen " * (i + 1), "de", 1) for i in range(8)]
    rows += [(30, None, "en", 1), (31, "", "de", 1), (32, "12 34 !!", "de", 1), (33, "собака и кошка спали", None, 1),
             (34, "the dog", None, 1), (34, "the dog", None, 1), (None, "die katze", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")


def test_odd_rows_and_clashing_columns(spark):
    docs = invented(spark)
    found = languages.identify_languages(docs, languages.fit_language_model(docs)).collect()
    assert len(found) == docs.count()
    by_id = {r.doc_id: (r.lang_pred, r.lang_rejected) for r in found}
    assert by_id[30] == by_id[31] == by_id[32] == ("und", True)
    assert by_id[33][1] and by_id[33][0] in ("en", "de")
    assert by_id[34] == ("en", False) and by_id[None] == ("de", False)


def test_rejected_documents_go(spark):
    docs = invented(spark)
    kept = languages.keep_known_languages(docs)
    assert kept.schema == docs.schema
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted([*range(8), *range(10, 18), 34, 34, -1])


def test_documents_in_an_unlearnt_language_go(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("doc_id % 4 = 0 and text rlike '[a-z]'")
    for unknown in ("en", "fr"):
        model = languages.fit_language_model(docs.where(F.col("lang") != unknown))
        rates = (languages.identify_languages(docs, model).groupBy((F.col("lang") == unknown).alias("unknown"))
                 .agg(F.avg(F.col("lang_rejected").cast("int")).alias("rejected")).collect())
        rejected = {r.unknown: r.rejected for r in rates}
        assert rejected[True] > 0.9 and rejected[False] < 0.05


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert languages.keep_known_languages(docs).count() == 0
