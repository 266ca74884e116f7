"""Quality rules whose limits follow the data.

What is usual differs between languages and sources, so no limit is fixed. Quantile sketches show how each group of
documents is spread in every measure; a document far outside the middle of its own group fails. Sketches merge: a group too
small to speak for itself is judged by all documents of its language, and a small language by all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrow_text import even_slices, number_values, split_lines, split_words
from ledgerlake.llm.common import materialise, row_mark, same

SYMBOLS = "[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_doubled_words"]
#: Each measure, and the least spread that counts as usual. Without it, a group in which nearly all documents have the
#: same value would reject every small difference.
MEASURES = {
    "word_length": ("try_divide(word_chars, n_words)", 0.4),
    "symbols": ("try_divide(n_symbols, n_words)", 0.03),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.08),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.08),
    "doubled_words": ("try_divide(n_doubled_words, n_words)", 0.04),
}


def words_in_repeated_windows(words: np.ndarray, owners: np.ndarray, width: int, texts: int) -> np.ndarray:
    """For each text, how many words lie in a window of ``width`` words (a power of two) that occurs in it twice or more."""
    size = len(words)
    if size < width:
        return np.zeros(texts, np.int64)
    same_text = owners[: size - width + 1] == owners[width - 1 :]
    window, length = number_values(owners * (int(words.max()) + 1) + words), 1
    while length < width:
        # Two equal halves make equal wholes, so numbers of short windows give those of windows twice as long.
        window = number_values(window[:-length] * size + window[length:])
        length *= 2
    window = window[same_text]
    repeated = np.flatnonzero(same_text)[np.bincount(window)[window] > 1] if len(window) else window
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + width, -1)
    return np.bincount(owners[np.cumsum(change[:-1]) > 0], minlength=texts)


def count_texts(texts: pa.Array) -> list[np.ndarray]:
    """The ``COUNTS`` of each text. A doubled word is the same as the one before it."""
    size = len(texts)
    words, owners = split_words(texts)
    numbers = number_values(words)
    doubled = (numbers[1:] == numbers[:-1]) & (owners[1:] == owners[:-1])
    lines, line_owners = split_lines(texts)
    n_lines = np.bincount(line_owners, minlength=size)
    different = np.unique(line_owners * (len(lines) + 1) + number_values(lines)) // (len(lines) + 1)
    return [
        np.bincount(owners, minlength=size),
        np.bincount(owners, pc.utf8_length(words).to_numpy(), size).astype(np.int64),
        pc.fill_null(pc.count_substring_regex(texts, SYMBOLS), 0).to_numpy(zero_copy_only=False).astype(np.int64),
        n_lines,
        n_lines - np.bincount(different, minlength=size),
        words_in_repeated_windows(numbers, owners, 8, size),
        np.bincount(owners[1:][doubled], minlength=size),
    ]


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_mark``, ``lang``, ``source`` and the ``COUNTS`` of each whole text; null texts count 0 throughout."""
    rows = docs.select("doc_id", row_mark().alias("row_mark"), "lang", "source", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in even_slices(batches):
            counts = [pa.array(c, pa.int64()) for c in count_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *counts], [*batch.schema.names[:4], *COUNTS])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:4])
    return rows.mapInArrow(run, f"{kept}, {', '.join(c + ' long' for c in COUNTS)}")


def usual_limits(measured: DataFrame, reach: float, group_size: int) -> DataFrame:
    """For each ``lang`` and ``source`` the lowest and highest usual value of each measure, as ``low_*`` and ``high_*``.

    They lie ``reach`` times the distance between the quartiles below the first and above the third.
    """
    names = list(MEASURES)
    seen = measured.filter("n_words > 0")
    sketches = [F.kll_sketch_agg_double(F.expr(MEASURES[name][0])).alias(name) for name in names]
    groups = materialise(seen.groupBy("lang", "source").agg(F.count("*").alias("size"), *sketches))

    def merged(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("size").alias("size"), *(F.kll_merge_agg_double(name).alias(name) for name in names))

    def part(rows: DataFrame, name: str) -> Column:
        return F.struct("size", *names).alias(name)

    languages = merged(groups, "lang")
    by_language = languages.select(F.col("lang").alias("__lang"), part(languages, "language"))
    overall = merged(languages)
    own = groups.select("lang", "source", part(groups, "own"))
    every = own.join(by_language, same(own["lang"], by_language["__lang"]), "left").join(F.broadcast(overall.select(part(overall, "overall"))))
    judge = F.when(F.col("own.size") >= group_size, F.col("own")).when(F.col("language.size") >= group_size, F.col("language")).otherwise(F.col("overall"))
    limits = []
    for name, (_, least) in MEASURES.items():
        first, third = (F.kll_sketch_get_quantile_double(F.col("judge." + name), F.lit(rank)) for rank in (0.25, 0.75))
        margin = reach * F.greatest(third - first, F.lit(least))
        limits += [(first - margin).alias("low_" + name), (third + margin).alias("high_" + name)]
    return every.withColumn("judge", judge).select(F.col("lang").alias("__lang"), F.col("source").alias("__source"), *limits)


def judge_quality(docs: DataFrame, reach: float = 5.0, group_size: int = 200) -> DataFrame:
    """The counts of each row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``, any others) and whether it is ``usual``.

    A text is usual if each measure lies within the limits of its language and source, both of which may be null. Groups
    of fewer than ``group_size`` documents are judged by their language, or by all. Texts without words, null ones too,
    count 0 and are usual: nothing in them can be measured. Repeated rows are judged alike. Sketches place a quartile
    within about 1.7% of the documents, so a rerun may judge a text at the very edge of its limits differently.
    """
    measured = materialise(measure_documents(docs))
    limits = usual_limits(measured, reach, group_size)
    judged = measured.join(limits, same(measured["lang"], limits["__lang"]) & same(measured["source"], limits["__source"]), "left")
    within = (F.coalesce(F.expr(value).between(F.col("low_" + name), F.col("high_" + name)), F.lit(True)) for name, (value, _) in MEASURES.items())
    return judged.withColumn("usual", (F.col("n_words") == 0) | reduce(and_, within)).select("doc_id", "row_mark", "lang", "source", *COUNTS, "usual")
