import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from service_adoption.llm import sharding
from tests.llm.rows import SCHEMA, documents, odd_texts, with_clashing_columns


def published_jump_hash(key, shards):
    key, at, following = key % 2 ** 64, -1, 0
    while following < shards:
        at = following
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        following = int((at + 1) * (2.0 ** 31 / ((key >> 33) + 1)))
    return at


def test_jump_hash_equals_the_published_algorithm(spark):
    keys = [0, 1, 2, 7, 99, 10 ** 12, 2 ** 63 - 1, -1, -2 ** 63]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    for shards in (1, 2, 8, 50):
        got = df.select("k", sharding.jump_hash(F.col("k"), shards)).collect()
        assert {k: s for k, s in got} == {k: published_jump_hash(k, shards) for k in keys}


def test_slots_have_no_gaps_and_growth_only_fills_the_new_shard(spark):
    rows = odd_texts() + [(i, f"text {i}") for i in range(100, 400)]
    docs = with_clashing_columns(documents(spark, rows), "shard", "block", "rank", "start")
    found = sharding.shard_documents(docs, shards=8, blocks=16).collect()
    slots = defaultdict(list)
    texts = defaultdict(list)
    for i, t in rows:
        texts[i].append((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())))
    for r in found:
        slots[r.shard].append(r.slot)
        assert (r.size, r.text_crc32) in texts[r.doc_id]
        assert r.grown_shard in (r.shard, 8) and r.shard == published_jump_hash(r.doc_id, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(found) == len(rows)


def test_empty_table_and_missing_id(spark):
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    row, = sharding.shard_documents(documents(spark, [(None, None)])).collect()
    assert (row.size, row.text_crc32, row.slot) == (1, 0, 0)
