"""Top-k search against scoring every pair."""

import random
from math import floor, isfinite

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import topk

SCHEMA = "vec_id long, embedding array<float>, rank string"


@pytest.mark.parametrize("block", [16, 1 << 10])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "SMALL_BLOCK", block)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 8)
    rng = random.Random(2)
    rows = [(i, [rng.randint(-64, 64) / 64 for _ in range(6)], None) for i in range(150)]
    rows += [(200 + i, [0.5] * 6, None) for i in range(40)] + [(300, [0.0] * 6, None)]
    odd = [(400, None, None), (410, [None, 1.0], None), (420, [float("nan")] * 6, None), (430, [float("inf")] * 6, None), (None, [1.0], None)]
    table = spark.createDataFrame(rows + odd, SCHEMA).withColumn("vector", topk.whole_numbers(F.col("embedding"), 1024))
    got = topk.search_vectors(table, table.filter("vec_id % 10 = 0"), 10).collect()
    whole = {i: [floor(1024 * x) for x in v] for i, v, _ in rows if all(map(isfinite, v))}
    want = []
    for q in whole:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:10])]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == sorted(want)


def test_small_and_repeated(spark):
    rows = [(1, [1e6, 2e6], None), (1, [1e6, 2e6], None), (2, [3e6], None), (3, [], None)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("vector", topk.whole_numbers(F.col("embedding"), 1024))
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in topk.search_vectors(table, table.filter("vec_id = 1")).collect())
    assert got == [(1, 1, 2, 3 * 1024**2 * 10**12), (1, 2, 3, 0)]
    assert topk.search_vectors(table.limit(0), table).count() == 0
