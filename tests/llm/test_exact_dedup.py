"""Exact de-duplication against a plain Python grouping, on small rows made for the test."""

import hashlib
import re

from ledgerlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

SCHEMA = "doc_id long, text string, lang string, `count` int"


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(squeezed(text), []).append((-len(text or ""), doc_id))
    return sorted((d, min(groups[squeezed(t)])[1], len(groups[squeezed(t)]), min(groups[squeezed(t)])[1] == d, hashlib.sha256(squeezed(t).encode()).hexdigest()) for d, t in rows)


def test_matches_plain_grouping(spark):
    texts = ["a b c", "abc", "a  b\tc ", None, "", " \n", "é x", "éx", "éx", "x" * 300 + " y", "x" * 300 + "z", "x" * 300 + "y", "a bc", "long " * 50_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, "same copy everywhere") for i in range(300)]
    docs = spark.createDataFrame([(*r, None, 1) for r in rows], SCHEMA)
    for hash_all in (True, False):
        got = find_exact_duplicates(docs, hash_all).collect()
        want = expected(rows)
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [w[:4] for w in want]
        digests = {w[0]: w[4] for w in want}
        assert all(r.text_sha256 == digests[r.doc_id] for r in got if hash_all or r.group_size > 1)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "t", None, 1), (1, "t", None, 1), (1, "other", "de", 2), (None, "t", None, 3), (None, None, None, 4)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted((r.doc_id or 0, r.kept) for r in find_exact_duplicates(docs).collect()) == [(0, True), (0, True), (1, False), (1, False), (1, True)]
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(None, "t", None, 3), (1, "other", "de", 2), (None, None, None, 4)], key=str)
    assert drop_exact_duplicates(docs.limit(0)).count() == 0
