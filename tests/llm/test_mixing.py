"""Mixing: targets against the plain resharing procedure, and how close whole copies come to them."""

import random
from collections import defaultdict

import pytest

from ledgerlake.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size string, copies string"


def plain_targets(sizes):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        left = total - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] > 3 * sizes[s]]
        if not above:
            return capped | share
        capped |= {s: 3 * sizes[s] for s in above}


def check(spark, rows):
    got = mix_sources(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = plain_targets(dict(sizes))
    for r in got:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source], abs=1e-6)
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r["size"]
    return got, taken, targets


def test_targets_are_met(spark):
    rng = random.Random(1)
    rows = []
    for source, documents, most in (("a", 300, 400), ("b", 40, 3000), ("é", 25, 50), ("c", 4, 9), (None, 60, 200)):
        rows += [(len(rows) + i, "w " * rng.randint(1, most), source) for i in range(documents)]
    rows += [(5000 + i, "same words here", "a") for i in range(900)]
    got, taken, targets = check(spark, rows)
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(0.01 * target, 3), source
    again = mix_sources(spark.createDataFrame([(*r, None, None) for r in rows[::-1]], SCHEMA)).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in got)


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (3, "one two", "b"), (3, "one two", "b"), (None, "x", "b"), (4, "long " * 50_000, "c")]
    check(spark, rows)
    check(spark, [(1, None, "a"), (2, " ", "b")])
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
