import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from service_adoption.llm import topk


def brute_force(rows, asked, k):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, query in usable:
        if asked(i):
            scored = sorted((-sum(a * b for a, b in zip(query, v)), j) for j, v in usable if j != i)[:k]
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scored, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(16_384, 512), (40, 7)])
def test_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(topk, "VECTORS_AT_ONCE", blocks[0])
    monkeypatch.setattr(topk, "QUERIES_AT_ONCE", blocks[1])
    rng = np.random.default_rng(5)
    vectors = np.round(rng.standard_normal((150, 6)), 1)
    vectors[100:] = vectors[rng.integers(0, 20, 50)]  # repeated vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(200, None), (210, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (220, [float("nan")] * 6), (230, [float("inf")] * 6), (240, [0.0] * 6), (250, [2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("block", F.lit("clash"))
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    got = topk.nearest_vectors(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 10 == 0, 5)


def test_early_stop_keeps_every_possible_member():
    rng = np.random.default_rng(7)
    rows = rng.integers(-130, 130, (4_000, 16))
    rows[:40] = np.clip(rows[0] + rng.integers(-3, 3, (40, 16)), -130, 130)
    index = topk.ImpactIndex(rows)
    for at in range(0, 4_000, 97):
        possible = index.candidates(rows[at], np.array([at]), 5)
        scores = rows @ rows[at]
        scores[at] = np.iinfo(np.int64).min
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(possible)


def test_fewer_vectors_than_asked_for_and_none(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in topk.nearest_vectors(few, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 32768), (1, 1, 0, 32768)]
    assert topk.nearest_vectors(few.limit(0), F.lit(True)).count() == 0


def test_repeated_query_row_gives_each_neighbour_once(spark):
    rows = [(0, [1.0]), (0, [1.0]), (0, [3.0]), (1, [0.5]), (2, [0.25])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = topk.nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 32768), (0, 2, 2, 16384)]
