from collections import defaultdict

from shelfwise.llm import sharding


def test_every_shard_fits_and_is_needed(spark):
    rows = [(i, "x" * (i % 50), "a") for i in range(900)] + [(7, "y" * 40, "a")] * 400
    rows += [(None, "z" * 30, "a")] * 60 + [(5000, "w" * 5000, "a"), (5001, None, "a"), (5002, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, depth string")
    found = sharding.assign_shards(docs, byte_limit=1000).collect()
    assert sorted((r.doc_id or -1, r.n_bytes) for r in found) == sorted((i or -1, len(t or "")) for i, t, _ in rows)
    shards = defaultdict(list)
    for r in found:
        shards[r.shard_id].append(r.n_bytes)
        assert r.shard_bytes >= r.n_bytes
    assert all(sum(v) <= 1000 or len(v) == 1 for v in shards.values())

    def bits(shard):
        depth, value = shard.split("-")[:2]
        return f"{int(value, 16):064b}"[-int(depth):]
    sizes = {bits(s): sum(v) for s, v in shards.items() if int(s.split("-")[0]) < 64}
    for code in sizes:
        family = sum(sum(v) for s, v in shards.items() if bits(s)[:len(code) - 1] == code[:-1])
        assert family > 1000


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "abc"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.shard_id) for r in sharding.assign_shards(docs).collect()} == {(1, "0-0"), (2, "0-0")}
    assert sharding.assign_shards(docs.limit(0)).count() == 0
