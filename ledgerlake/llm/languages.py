"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of how its words are spelled. A text gets the language whose model needs the fewest bits for
a character. All models share one sorted array of n-gram hashes for each n-gram length, with an entry for each language that has the n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import row_mark
from ledgerlake.llm.words import WordBatch, gram_hashes, number_words, spell, sum_by_text

UNKNOWN = "und"
#: Characters in the longest n-gram.
ORDER = 5
#: A character never seen in training counts as one of so many.
ALPHABET = 10_000
#: Words looked up at a time for up to eight languages, to bound memory; fewer for more.
SLICE = 1 << 14
#: Texts to learn from in all, dealt evenly over the languages, and how many each has at least.
TEXTS, FEWEST_TEXTS = 40_000, 40
#: Characters learned from the beginning of a text that is too long to be learned whole.
PIECE = 20_000
_LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])


@dataclass
class LanguageModels:
    """Models of several languages, looked up together.

    ``grams[k]`` holds the sorted hashes of all strings of ``k + 1`` characters. Entries ``starts[k][i]`` up to
    ``starts[k][i + 1]`` belong to string ``i``, one for each language that has it: ``owner[k]`` is the language, ``seen[k]``
    the discounted probability of the last character after the others, and ``rest[k]`` the weight that the string, as a
    context, leaves to shorter ones.
    """

    languages: list[str]
    grams: list[np.ndarray]
    starts: list[np.ndarray]
    owner: list[np.ndarray]
    seen: list[np.ndarray]
    rest: list[np.ndarray]
    first_rest: np.ndarray
    sharpness: float = 1.0
    limit: float = np.inf

    def word_bits(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word: bits under each language, number of characters, number of letters."""
        step = max(SLICE * 8 // max(len(self.languages), 8), 64)
        parts = [self._slice_bits(words[i : i + step]) for i in range(0, max(len(words), 1), step)]
        return tuple(np.concatenate(column) for column in zip(*parts, strict=True))

    def _slice_bits(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        letters = spell(words)
        hashes = gram_hashes(letters, len(self.grams))
        chance = np.repeat((self.first_rest / ALPHABET)[None], len(letters.points), axis=0).astype(np.float32)
        weight = None
        for k, sorted_hashes in enumerate(self.grams):
            place = np.minimum(np.searchsorted(sorted_hashes, hashes[k]), len(sorted_hashes) - 1)
            first = self.starts[k][place]
            entries = np.where(sorted_hashes[place] == hashes[k], self.starts[k][place + 1] - first, 0)
            before = np.cumsum(entries) - entries
            entry = np.arange(entries.sum()) + np.repeat(first - before, entries)
            cell = np.repeat(np.arange(len(place)) * len(self.languages), entries) + self.owner[k][entry]
            known = np.zeros_like(chance)
            known.ravel()[cell] = self.seen[k][entry]
            if k == 0:
                chance += known
            else:
                deep = letters.depth >= k
                chance[deep] = known[deep] + weight[deep] * chance[deep]
            left = np.ones_like(chance)
            left.ravel()[cell] = self.rest[k][entry]
            weight = np.ones_like(chance)
            weight[1:] = left[:-1]
        counted = letters.word >= 0
        word = letters.word[counted]
        bits = -np.log2(chance[counted])
        total = np.stack([np.bincount(word, bits[:, i], len(words)) for i in range(len(self.languages))], axis=1)
        characters = np.bincount(word, minlength=len(words))
        return total, characters, np.bincount(word, _LETTER[letters.points[counted]], len(words))

    def text_bits(self, batch: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """For each text: bits a character under each language, and whether it has a letter."""
        bits, characters, letters = self.word_bits(batch.words)
        size = np.maximum(sum_by_text(characters, batch), 1)
        each = [sum_by_text(bits[:, i].astype(np.float32), batch) / size for i in range(len(self.languages))]
        return np.stack(each, axis=1), sum_by_text(letters, batch) > 0

    def judge(self, batch: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each text: number of the best language, its probability, bits a character, and whether it has a letter."""
        bits, lettered = self.text_bits(batch)
        best = bits.argmin(axis=1)
        fewest = bits[np.arange(len(bits)), best]
        return best, 1 / np.exp2(-self.sharpness * (bits - fewest[:, None])).sum(axis=1), fewest, lettered


def _count_grams(batch: WordBatch) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: distinct strings, their contexts' hashes, their Kneser-Ney counts, and one place where each occurs."""
    letters = spell(batch.words)
    hashes = gram_hashes(letters, ORDER)
    times = np.bincount(batch.codes, minlength=len(batch.words))
    out = []
    for k in range(ORDER):
        at = np.flatnonzero((letters.depth >= max(k, 1)) & (letters.word >= 0))
        grams, first, inverse = np.unique(hashes[k][at], return_index=True, return_inverse=True)
        counts = np.bincount(inverse, times[letters.word[at]], len(grams))
        first = at[first]
        context = hashes[k - 1][first - 1] if k else np.zeros(len(first), np.uint64)
        out.append([grams, context, counts, first])
    for k in range(ORDER - 1):
        # Shorter strings count the different characters that occur before them; at the start of a word there are none.
        grams, _, counts, first = out[k]
        extended = np.searchsorted(grams, hashes[k][out[k + 1][3]])
        before = np.bincount(extended, minlength=len(grams))
        out[k][2] = np.where((letters.depth[first] == k) & (k > 0), counts, np.maximum(before, 1))
    return [tuple(x) for x in out]


def fit_models(texts: dict[str, pa.Array]) -> LanguageModels:
    """Kneser-Ney models from texts by language."""
    languages = sorted(texts)
    counted = [_count_grams(number_words(texts[name])) for name in languages]
    grams, starts, owner, seen, rest, first_rest = [], [], [], [], [], np.ones(len(languages), np.float32)
    parts = [[] for _ in range(ORDER)]
    for column, tables in enumerate(counted):
        lefts = [(np.zeros(0, np.uint64), np.zeros(0))] * (ORDER + 1)
        chances = []
        for k, (own, context, counts, _) in enumerate(tables):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
            groups, inverse = np.unique(context, return_inverse=True)
            total = np.bincount(inverse, counts, len(groups))
            chances.append((own, (counts - discount) / total[inverse]))
            lefts[k] = (groups, discount * np.bincount(inverse, minlength=len(groups)) / total)
        if len(lefts[0][1]):
            first_rest[column] = lefts[0][1][0]
        for k, (own, chance) in enumerate(chances):
            contexts, left = lefts[k + 1]
            strings = np.union1d(own, contexts)
            values = np.zeros((2, len(strings)), np.float32)
            values[1] = 1
            values[0, np.searchsorted(strings, own)] = chance
            values[1, np.searchsorted(strings, contexts)] = left
            parts[k].append((strings, np.full(len(strings), column, np.int32), *values))
    for some in parts:
        strings, owners, chances, lefts = (np.concatenate(column) for column in zip(*some, strict=True))
        order = np.argsort(strings, kind="stable")
        distinct, first = np.unique(strings[order], return_index=True)
        # One string without entries, so that there is always one to look at.
        grams.append(np.append(distinct, np.uint64(2**64 - 1)))
        starts.append(np.r_[first, len(order), len(order)])
        owner.append(owners[order])
        seen.append(chances[order])
        rest.append(lefts[order])
    return LanguageModels(languages, grams, starts, owner, seen, rest, first_rest)


def learn_languages(labelled: DataFrame, texts_per_language: int = 400, longest: int = 200_000) -> LanguageModels:
    """Models for all values of ``lang`` in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Learns from a sample of about ``texts_per_language`` texts for each language, chosen by a hash of their ids; from fewer
    where there are more than a hundred languages. Of texts with more than ``longest`` characters it takes the beginning.
    Three quarters of the sample give the counts; the others set how sharply probabilities differ, and above how many bits
    a character a text is in none of the languages.
    """
    usable = labelled.filter("lang is not null and text is not null")
    sizes = usable.groupBy("lang").count().orderBy("lang").collect()
    if not sizes:
        return LanguageModels([], [], [], [], [], [], np.zeros(0))
    wanted = min(texts_per_language, max(TEXTS // len(sizes), FEWEST_TEXTS))
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], min(1.0, wanted / r["count"]))))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003
    piece = F.when(F.length("text") <= longest, F.col("text")).otherwise(F.substring("text", 1, PIECE))
    sample = usable.filter(chosen).select("lang", piece.alias("text")).toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    texts = {}
    for name in sample["lang"].unique().to_pylist():
        mine = sample.filter(pc.equal(sample["lang"], name))["text"].combine_chunks()
        texts[name] = mine.chunk(0) if isinstance(mine, pa.ChunkedArray) else mine
    if not texts:
        return LanguageModels([], [], [], [], [], [], np.zeros(0))
    held = {name: np.arange(len(t)) % 4 == 3 for name, t in texts.items()}
    models = fit_models({name: t.filter(pa.array(~held[name])) for name, t in texts.items()})
    _calibrate(models, {name: t.filter(pa.array(held[name])) for name, t in texts.items()})
    return models


def _calibrate(models: LanguageModels, held: dict[str, pa.Array]) -> None:
    """Set sharpness and limit from texts that gave no counts."""
    bits, truth = [], []
    for column, name in enumerate(models.languages):
        if len(held[name]):
            each, lettered = models.text_bits(number_words(held[name]))
            bits.append(each[lettered])
            truth.append(np.full(int(lettered.sum()), column))
    if not bits or not sum(map(len, bits)):
        return
    bits, truth = np.concatenate(bits), np.concatenate(truth)
    own = bits[np.arange(len(bits)), truth]

    def loss(sharpness: float) -> float:
        return float(np.mean(np.log2(np.exp2(-sharpness * (bits - own[:, None])).sum(axis=1))))

    models.sharpness = min((2.0**i for i in range(7)), key=loss)
    # Clean text that is unlike the sample (short, or full of names) must stay below the limit.
    models.limit = 1.5 * float(np.quantile(own, 0.99)) + 1


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``, any others), judged by its whole text alone.

    Returns ``doc_id``, ``row_mark``, ``lang_pred``, ``score`` (probability of that language among those learned),
    ``bits`` a character, and ``rejected``: no letter in the text, or more bits a character than text in any learned
    language takes. A text without letters, empty and null ones included, is ``und`` with score 0; so is every text if
    nothing was learned.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(models)
    names = ["doc_id", "row_mark", "lang_pred", "score", "bits", "rejected"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        labels = np.array([*own.languages, UNKNOWN], object)
        for batch in batches:
            best, score, bits, lettered = _judge(own, batch.column("text"))
            columns = [
                batch.column("doc_id"),
                batch.column("row_mark"),
                pa.array(labels[np.where(lettered, best, len(labels) - 1)], pa.string()),
                pa.array(np.where(lettered, score, 0.0)),
                pa.array(bits),
                pa.array(~lettered | (bits > own.limit)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {id_type}, row_mark long, lang_pred string, score double, bits double, rejected boolean"
    return docs.select("doc_id", row_mark().alias("row_mark"), "text").mapInArrow(run, schema)


def _judge(models: LanguageModels, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    size = len(texts)
    if models.languages and size:
        return models.judge(number_words(texts))
    return np.zeros(size, int), np.zeros(size), np.zeros(size), np.zeros(size, bool)


def drop_unidentified(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` without the rows that :func:`identify_languages` rejects; columns unchanged. Rows stay where they are."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, bits, lettered = _judge(shared.value, batch.column("text"))
            yield batch.filter(pa.array(lettered & (bits <= shared.value.limit)))

    return docs.mapInArrow(run, docs.schema)
