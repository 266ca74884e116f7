"""Language-model scores: base figures against plain counting, probabilities that add up, and held-out texts."""

from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.bit_model import BitModel, count_bits
from ledgerlake.llm.lm_scores import _by_batch, _for_counting, _packed, _unpacked, score_documents
from ledgerlake.llm.word_order import CELLS, CODES, OrderModel, count_order, word_codes, word_hashes

SCHEMA = "doc_id long, text string, learned boolean, topic string, score string"


def test_spelling_is_a_distribution():
    words = [b"ab", b"ba", b"aab", "é".encode()]
    model = BitModel(count_bits(words))
    model.learn([words] * 5)
    one = [bytes([i]) for i in range(256) if i not in (32,)]
    two = [bytes(p) for p in product(range(256), repeat=2) if 32 not in p]
    total = np.power(10.0, model.word_logs(one + two)).sum()
    assert 0 < total < 1


def test_base_figures_and_odd_texts(spark):
    texts = [("a b a", True, "x"), ("A c\tC", True, "y"), ("a new", False, None), (None, True, None), ("", False, "x"), ("long " * 60_000, False, "x"), ("a b a", True, "x")]
    rows = [(i, *t, None) for i, t in enumerate(texts)] + [(0, *texts[0], None), (None, "a", False, None, None)]
    got = score_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    counts = Counter()
    for _, text, learned, *_ in rows:
        if learned:
            counts.update([*(text or "").lower().split(), None])
    total, types = sum(counts.values()), len(counts)
    by_id = {r[0]: [*(r[1] or "").lower().split(), None] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        tokens = by_id[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert r.base_score == pytest.approx(sum(log10((counts[t] + 1) / (total + types + 1)) for t in tokens))
        assert r.score < 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", False, None, None)], SCHEMA)
    row = score_documents(docs).first()
    assert row.train_tokens == 0 and row.n_known == 0 and row.score < 0
    assert score_documents(docs.limit(0)).count() == 0


def test_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumnRenamed("lang", "topic").withColumn("learned", F.col("doc_id") % 7 != 2)
    held = score_documents(docs).filter("not learned").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (held[0] - held[1]) / held[2] > 0.2


def test_word_order_counts(spark):
    # Made-up sentences: the held-out ones have the same known words, once in order and once scrambled.
    train = [(i, f"the {a} cat sat on the {b} mat", True, "x", None) for i, (a, b) in enumerate(product(["old", "red", "big"], repeat=2))]
    held = [(100, "the old cat sat on a red mat", False, "x", None), (101, "mat a on red sat old the cat", False, "x", None)]
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(train + held, SCHEMA)).collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score)
    assert got[100].score > got[101].score + 2


def test_following_words_are_a_distribution():
    words = [str(i).encode() for i in range(300)]
    hashes, total = word_hashes(words), np.zeros(CELLS + 2 * CODES, np.int64)
    rng = np.random.default_rng(1)
    text = rng.integers(0, 301, 5000)
    starts, topic = np.array([0, len(text)]), np.zeros(len(text), np.int64)
    count_order(hashes[text], starts, topic, total)
    model = OrderModel(total)
    model.learn(hashes[text], starts, topic, np.full(model.weights.shape, 1e-6))
    # Every code there is, each after the same word.
    codes = np.arange(CODES, dtype=np.uint64) << np.uint64(50)
    pairs = np.stack([np.full(CODES, hashes[7]), codes], axis=1).ravel()
    chances = model.code_chances(pairs, np.arange(0, 2 * CODES + 1, 2), np.zeros(2 * CODES, np.int64), np.zeros(2 * CODES))[1::2]
    assert chances.sum() == pytest.approx(1, abs=1e-4)
    assert chances[np.unique(word_codes(hashes))].sum() > 0.95


def test_weights_prefer_what_predicts():
    # Made-up texts in which the word before decides the next, and others in which it says nothing.
    words = [str(i).encode() for i in range(64)]
    hashes, rng = word_hashes(words), np.random.default_rng(3)
    for text, gain in ((np.arange(6000) * 5 % 64, 3.5), (rng.integers(0, 64, 6000), -0.2)):
        total, starts, topic = np.zeros(CELLS + CODES, np.int64), np.array([0, len(text)]), np.zeros(len(text), np.int64)
        count_order(hashes[text], starts, topic, total)
        model = OrderModel(total)
        before = np.log(model.code_chances(hashes[text], starts, topic, np.ones(len(text)))).mean()
        for _ in range(5):
            model.learn(hashes[text], starts, topic, np.full(model.weights.shape, 1e-6))
        after = np.log(model.code_chances(hashes[text], starts, topic, np.ones(len(text)))).mean()
        assert after >= before - 0.01
        assert after > gain - np.log(64)


def test_little_is_stored(spark):
    counts = np.random.default_rng(5).integers(0, 16, 10_000)
    assert len(_packed(counts)) < 5_500
    for kept in (counts, counts[:0], -counts):
        assert _unpacked(_packed(kept), len(kept), "i8").tolist() == kept.tolist()
    # Each counting task passes on a whole table, so a small input in many parts is not counted in as many tasks.
    assert _for_counting(spark.range(0, 1000, 1, 100)).rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    words = spark.range(0, 1000, 1, 3).selectExpr("id % 7 batch", "int(1000 - id) code", "float(-id) spelled", "id t0", "id * id t1")
    found = {}
    for row in _by_batch(words, ["t0", "t1"]).collect():
        code = np.cumsum(_unpacked(row["steps"], row["size"], "i4"))
        first, second = _unpacked(row["counts"], 2 * row["size"], "i8").reshape(2, -1)
        found |= {(row["batch"], c): v for c, *v in zip(code.tolist(), _unpacked(row["spelled"], row["size"], "f4").tolist(), first.tolist(), second.tolist(), strict=True)}
    assert found == {(i % 7, 1000 - i): [-i, i, i * i] for i in range(1000)}
