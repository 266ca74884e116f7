"""SimHash groups against a brute-force comparison of all pairs, on rows made for the test."""

import random

import numpy as np
import pytest
import xxhash

from ledgerlake.llm.simhash import fingerprint, link_fingerprints, near_duplicate_groups
from ledgerlake.operators.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string"


def slow_fingerprint(text, words=4):
    tokens = [t for t in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if t]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(prints, max_bits):
    """Smallest index reachable, by comparing all pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= max_bits and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def signed(value):
    return int(np.uint64(value).astype(np.int64))


@pytest.mark.parametrize("bucket_rows", [1 << 16, 10])
def test_links_connect_all_close_fingerprints(spark, bucket_rows):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    for base in [*prints[:20], *[prints[0]] * 40]:
        value = base
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            value ^= 1 << bit
        prints.append(value)
    prints = sorted(set(prints), key=signed)
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    links = link_fingerprints(table, 4, bucket_rows)
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    want = groups_of(prints, 4)
    assert [got.get(signed(p), signed(p)) for p in prints] == [signed(prints[w]) for w in want]


def test_documents(spark):
    rng = random.Random(3)
    words = ["w%d" % i for i in range(500)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(6)]
    texts = [None, "", " \n\t", "one", "One", "one two", "a b c d", "A\tb  c\nd", "É x y z w", *base, *(b.upper() for b in base), *(b + " tail" for b in base), "word " * 30_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, None, "clash"), (None, "one", "clash")]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    prints = [slow_fingerprint(t) for t in texts]
    assert [fingerprint(t, 4) for t in texts] == prints
    want = groups_of(prints, 4)
    for r in got:
        if r.doc_id is not None:
            assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", want[r.doc_id])
    assert next(r.component_id for r in got if r.doc_id is None) == 3


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
