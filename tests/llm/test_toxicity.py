"""Toxicity: held-out accuracy on stored labels, and misspellings and odd texts made for the test."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlake.llm.toxicity import fit_toxicity, learn_toxicity, score_toxicity
from ledgerlake.llm.words import number_words

SCHEMA = "doc_id long, text string, score string"


def test_held_out_ranking(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "toxic")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_toxicity(docs, labels.filter(~held))
    rows = score_toxicity(docs.filter(held), model).join(labels, "doc_id").select("score", "toxic").toPandas()
    toxic, clean = rows[rows.toxic == 1].score.to_numpy(), rows[rows.toxic == 0].score.to_numpy()
    assert (toxic[:, None] > clean).mean() > 0.93
    assert (clean >= 0.5).mean() < 0.03


def test_misspellings_share_subwords():
    # The insults and the sentences around them are made up for the test.
    rng = random.Random(4)
    harmless = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(400)]
    insults = ["blockheaded", "nincompoopish"]
    texts = [" ".join(rng.choices(harmless, k=60) + [rng.choice(insults)] * (i % 2)) for i in range(300)]
    model = fit_toxicity(pa.array(texts), np.arange(300) % 2)
    weights = model.word_weights([b"blockheaded", b"blockheadedd", b"nincompoopi5h", *(w.encode() for w in harmless)])
    assert weights[:3].min() > np.quantile(weights[3:], 0.99)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, ("you dolt " if i % 2 else "kind words ") + f"{i}", None) for i in range(200)], SCHEMA)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic").union(spark.createDataFrame([(5000, 1), (None, 1), (3, None)], "doc_id long, toxic int"))
    model = learn_toxicity(docs, labels)
    odd = [(1, None, None), (2, "", None), (2, "", None), (None, " \n", None), (4, "kind words " * 50_000, None), (5, "kind words " * 5000 + "dolt", None)]
    got = [(r.doc_id, r.score) for r in score_toxicity(spark.createDataFrame(odd, SCHEMA), model).collect()]
    assert len(got) == 6 and all(0 <= s <= 1 for _, s in got)
    assert all((s >= 0.5) == (i == 5) for i, s in got)
    assert score_toxicity(docs.limit(0), model).count() == 0
    assert {round(r.score) for r in score_toxicity(docs, learn_toxicity(docs, labels.limit(0))).collect()} == {0}
    assert len(number_words(pa.array([None, "A b"])).words) == 2
