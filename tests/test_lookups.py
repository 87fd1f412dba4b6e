"""The lookup join (rows made up for the test)."""

from shelfwise.operators.catalog import one_title_per_book
from shelfwise.operators.lookups import lookup_by_key
from tests.helpers import norm_rows


def test_equals_the_plain_join(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "missing")], "id int, k string")
    lookup = spark.createDataFrame([("a", "A"), ("b", "B"), ("other", "O"), (None, "N")], "k string, v string")
    assert norm_rows(lookup_by_key(facts, lookup, "k").select("id", "v").collect()) == norm_rows(
        [(1, "A"), (2, "A"), (3, "B"), (4, None), (5, None)])
    assert lookup_by_key(facts, lookup, "k", "inner").count() == 3


def test_a_hot_key_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        facts = spark.range(0, 60_000, 1, 8).selectExpr("id", "if(id % 3 = 0, cast(id as string), '7') book_id")
        books = spark.range(2_000).selectExpr("cast(id as string) book_id", "concat('t', id) title")
        found = lookup_by_key(facts, one_title_per_book(books).select("book_id", "title"), "book_id")
        assert len(found.collect()) == 60_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
