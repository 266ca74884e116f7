"""Ranked search against scores of every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

from ledgerlake.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def every_score(docs, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, tf) for doc_id, tf in counted if tf]
    n, total = len(counted), sum(sum(tf.values()) for _, tf in counted)
    df = Counter(t for _, tf in counted for t in tf)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, tf in counted:
            m = 50 + 50 * sum(tf.values()) * n // total
            parts = (math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 20 * m)) for t in set(terms(text)) if t in tf)
            if doc_id is not None and (score := sum(parts)) > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def compare(spark, docs, items, k):
    table = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, item_id string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 9) for i, t in items], "item_id long, text string, doc_id int")
    assert sorted((tuple(r) for r in search_documents(table, asked, k).collect()), key=str) == every_score(docs, items, k)


def test_same_as_scoring_every_document(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(600)]

    def text(size):
        return " ".join(words[min(int(rng.paretovariate(0.6)) - 1, 599)] for _ in range(size))

    docs = [(i, text(rng.randrange(1, 60))) for i in range(3000)]
    docs += [(3000 + i, docs[7][1]) for i in range(200)]  # many equal documents: ties
    compare(spark, docs, [(i, text(20)) for i in range(30)] + [(99, docs[7][1])], 10)


def test_odd_texts(spark):
    docs = [(1, "Émile's café x, CAFÉ café"), (2, None), (3, ""), (4, "... !!"), (None, "café olé"), (5, "a " * 50_000 + "rare"), (5, "rare"), (6, "\x00A\x7fb_c😀d"), (7, "a b c")]
    compare(spark, docs, [(1, "café rare"), (2, None), (3, "?"), (4, "unknown"), (5, "A B C 😀d"), (5, "rare rare")], 3)


def test_empty_tables(spark):
    compare(spark, [], [(1, "a")], 3)
    compare(spark, [(1, "a")], [], 3)
    compare(spark, [(1, None)], [(1, "a")], 3)
