"""Toxicity scores from subword embeddings.

A word is an average of embeddings: its own and those of its character n-grams, so a misspelt insult still resembles the
insult. The average goes through a linear softmax. A text is as toxic as its worst word: averaged over a whole text, one
insult would vanish among thousands of harmless words. Embeddings and softmax are trained together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import row_mark
from ledgerlake.llm.words import WordBatch, gram_hashes, number_words, spell

#: Bits of an n-gram's hash bucket, numbers of an embedding, shortest and longest n-gram.
BUCKET_BITS, WIDTH, SHORTEST, LONGEST = 18, 8, 3, 6
BUCKETS = 1 << BUCKET_BITS
#: Words whose n-grams are made at a time, to bound memory.
SLICE = 1 << 14
#: How strongly, at the end of training, the worst words of a text outweigh its others.
SHARPNESS = 8.0


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the words, the word that each belongs to, and its share in that word's vector.

    Half of a vector comes from the word as a whole, so that known words are told apart from ones spelled like them.
    """
    letters = spell(words)
    hashes = gram_hashes(letters, LONGEST)
    grams, owners = [], []
    for n in range(SHORTEST, LONGEST + 1):
        at = np.flatnonzero((letters.depth >= n - 1) & (letters.word >= 0))
        grams.append(hashes[n - 1][at] + np.uint64(n))
        owners.append(letters.word[at])
    parts = np.bincount(np.concatenate(owners), minlength=len(words))
    shares = [0.5 / parts[o] for o in owners]
    counted = np.flatnonzero(letters.word >= 0)
    if len(counted):
        place = np.arange(1, letters.depth.max() + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        mixed = letters.points[counted].astype(np.uint64) * (place[letters.depth[counted] - 1] | np.uint64(1))
        starts = np.flatnonzero(np.r_[True, np.diff(letters.word[counted]) > 0])
        grams.append(np.add.reduceat(mixed, starts))
        owners.append(letters.word[counted][starts])
        shares.append(np.full(len(starts), 0.5))
    mixed = np.concatenate(grams) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), np.concatenate(owners), np.concatenate(shares)


@dataclass
class ToxicityModel:
    """The trained model, folded for scoring: what each n-gram bucket adds to the log-odds of a word, and the bias."""

    weights: np.ndarray
    bias: float

    def word_weights(self, words: list[bytes]) -> np.ndarray:
        out = np.zeros(len(words), np.float32)
        for start in range(0, len(words), SLICE):
            part = words[start : start + SLICE]
            grams, owners, shares = subwords(part)
            out[start : start + len(part)] = np.bincount(owners, self.weights[grams] * shares, len(part))
        return out

    def score(self, batch: WordBatch) -> np.ndarray:
        """Probability that each text is toxic; a text without words gets that of a neutral word."""
        worst = np.zeros(len(batch.starts) - 1)
        filled = np.flatnonzero(np.diff(batch.starts))
        if len(filled):
            worst[filled] = np.maximum.reduceat(self.word_weights(batch.words)[batch.codes], batch.starts[filled])
        return 1 / (1 + np.exp(-np.clip(worst + self.bias, -50, 50)))


def fit_toxicity(texts: pa.Array, toxic: np.ndarray, rounds: int = 60, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax on whole texts with labels 0 and 1.

    All words of a text share its label's pull at first; over the rounds it concentrates on the worst ones. Toxic and
    other texts count the same in total.
    """
    batch = number_words(texts)
    keep = np.diff(batch.starts) > 0
    lengths = np.diff(batch.starts)[keep]
    toxic = np.asarray(toxic, np.float64)[keep]
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -20.0 if not toxic.sum() else 20.0)
    starts = np.r_[0, np.cumsum(lengths)]
    pieces = [subwords(batch.words[i : i + SLICE]) for i in range(0, len(batch.words), SLICE)]
    grams = np.concatenate([g for g, _, _ in pieces])
    owners = np.concatenate([o + i * SLICE for i, (_, o, _) in enumerate(pieces)])
    shares = np.concatenate([s for _, _, s in pieces])
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.01, (BUCKETS, WIDTH))
    softmax = rng.normal(0, 1, WIDTH)
    bias, slow_table, slow_softmax, slow_bias = 0.0, np.full((BUCKETS, 1), 1e-12), np.full(WIDTH, 1e-12), 1e-12
    balance = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum()))
    for turn in range(rounds):
        sharp = SHARPNESS * turn / rounds
        words = np.bincount(owners, (table @ softmax)[grams] * shares, len(batch.words))
        tokens = words[batch.codes]
        highest = np.maximum.reduceat(tokens, starts[:-1])
        pull = np.exp(sharp * (tokens - np.repeat(highest, lengths)))
        pull /= np.repeat(np.add.reduceat(pull, starts[:-1]), lengths)
        logits = np.add.reduceat(pull * tokens, starts[:-1]) + bias
        error = (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - toxic) * balance
        word = np.bincount(batch.codes, pull * np.repeat(error, lengths), len(batch.words))
        bucket = np.bincount(grams, word[owners] * shares, BUCKETS)[:, None]
        move_table, move_softmax = bucket * softmax, (bucket * table).sum(axis=0)
        slow_table += (move_table**2).mean(axis=1, keepdims=True)
        slow_softmax += move_softmax**2
        slow_bias += error.sum() ** 2
        table -= 0.3 * move_table / np.sqrt(slow_table)
        softmax -= 0.05 * move_softmax / np.sqrt(slow_softmax)
        bias -= 0.3 * error.sum() / np.sqrt(slow_bias)
    return ToxicityModel((table @ softmax).astype(np.float32), float(bias))


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = 3000, longest: int = 50_000) -> ToxicityModel:
    """Train on about ``most_texts`` labelled documents of up to ``longest`` characters, half of them toxic if there are enough.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``. The sample is chosen by a hash of the ids.
    An eighth of it sets the bias, so that as many texts as possible fall on their side of one half.
    """
    usable = labels.filter("toxic in (0, 1) and doc_id is not null")
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, most_texts / 2 / max(sizes.get(1, 0), 1)).otherwise(most_texts / 2 / max(sizes.get(0, 0), 1))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select("doc_id", "toxic").distinct()
    short = docs.filter(F.length("text") <= longest).select("doc_id", "text")
    # About most_texts ids of 12 bytes each: the sample's size is bounded, whatever the tables hold.
    sample = short.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts, toxic = sample["text"].combine_chunks(), sample["toxic"].to_numpy()
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    held = np.arange(len(toxic)) % 8 == 7
    model = fit_toxicity(texts.filter(pa.array(~held)), toxic[~held])
    if 0 < toxic[held].sum() < held.sum():
        _set_bias(model, model.score(number_words(texts.filter(pa.array(held)))), toxic[held])
    return model


def _set_bias(model: ToxicityModel, scores: np.ndarray, toxic: np.ndarray) -> None:
    """Move the bias to the middle of the gap that separates held-back texts best; harmless texts weigh three times."""
    scores = np.clip(scores, 1e-15, 1 - 1e-15)
    logits = np.log(scores / (1 - scores))
    edges = np.r_[logits.min() - 1, np.sort(logits), logits.max() + 1]
    cuts = (edges[1:] + edges[:-1]) / 2
    wrong = [3 * ((logits >= c) & (toxic == 0)).sum() + ((logits < c) & (toxic == 1)).sum() for c in cuts]
    best = np.flatnonzero(np.array(wrong) == min(wrong))
    model.bias -= float(cuts[best[len(best) // 2]])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``row_mark`` and ``score`` (0 to 1, higher: more likely toxic) for each row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and any other columns. Scores come from the whole text alone; null, empty and blank
    texts score like harmless words.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score(number_words(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_mark"), pa.array(score)], ["doc_id", "row_mark", "score"])

    return docs.select("doc_id", row_mark().alias("row_mark"), "text").mapInArrow(run, f"doc_id {id_type}, row_mark long, score double")
