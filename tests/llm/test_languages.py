"""Language models: probabilities that add up, held-out accuracy, and odd texts."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlake.llm.languages import drop_unidentified, fit_models, identify_languages, learn_languages

SCHEMA = "doc_id long, text string, lang string, score string"


def test_word_probabilities_add_up():
    models = fit_models({"a": pa.array(["ab ba b a abab aab b a ba"] * 3), "b": pa.array(["bb bbb b"] * 3)})
    words = ["".join(w).encode() for n in range(1, 13) for w in product("ab", repeat=n)]
    total = np.exp2(-models.word_bits(words)[0]).sum(axis=0)
    assert (total < 1).all() and total[0] > 0.9


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    models = learn_languages(docs.filter(~held))
    rows = identify_languages(docs.filter(held), models).join(docs.select("doc_id", "lang"), "doc_id").filter("lang is not null").collect()
    right = sum(r.lang_pred == r.lang for r in rows)
    assert right >= 0.97 * len(rows)
    assert sum(r.rejected for r in rows) <= 0.01 * len(rows)


def test_odd_texts(spark):
    words = {"en": "the cat sat on the mat and the dog ran", "de": "der hund und die katze schliefen auf dem teppich"}
    train = spark.createDataFrame([(i, words[lang] + f" {i}", lang, None) for i in range(80) for lang in words] + [(900, None, "xx", None), (901, "t", None, None)], SCHEMA)
    models = learn_languages(train)
    assert models.languages == ["de", "en"]
    texts = [None, "", " \n", "123 %%% 4", "the dog and the cat", "DER HUND UND DIE KATZE", "the cat " * 40_000, "the cat", "the cat"]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA), models).collect()}
    assert [got[i].lang_pred for i in range(9)] == ["und"] * 4 + ["en", "de", "en", "en", "en"]
    assert all(got[i].rejected and got[i].score == 0 for i in range(4))
    assert all(0.5 <= got[i].score <= 1 and not got[i].rejected for i in range(4, 9))
    rows = spark.createDataFrame([(i, t, None, str(i)) for i, t in enumerate(texts)], SCHEMA)
    left = drop_unidentified(rows, models)
    assert left.columns == rows.columns and sorted(map(tuple, left.collect())) == sorted(map(tuple, rows.filter("doc_id >= 4").collect()))
    nothing = learn_languages(train.limit(0))
    assert {r.lang_pred for r in identify_languages(train, nothing).collect()} == {"und"}
    assert drop_unidentified(train, nothing).isEmpty()
    assert identify_languages(train.limit(0), models).count() == 0


def test_every_labelled_language_is_learned(spark):
    # Made-up languages, each with three letters of its own; the last has only texts of over 200,000 characters.
    def text(n, i):
        a, b, c = (chr(0x4E00 + 3 * n + k) for k in range(3))
        return f"{a}{b} {b}{c}{a} {c}{c} {a}{b}{c} " * (2 + i % 3 if n < 129 else 20_000)

    rows = [(10 * n + i, text(n, i), f"l{n:03}", None) for n in range(130) for i in range(4 + (n < 100))]
    docs = spark.createDataFrame(rows, SCHEMA)
    models = learn_languages(docs)
    assert models.languages == [f"l{n:03}" for n in range(130)]
    judged = identify_languages(docs, models).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert all(r.lang_pred == r.lang and not r.rejected for r in judged)
