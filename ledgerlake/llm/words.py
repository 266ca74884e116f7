"""Word numbers for a batch of texts, so that work per word is done once for each distinct word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class WordBatch(NamedTuple):
    """Texts as word numbers: text ``i`` holds ``codes[starts[i]:starts[i + 1]]``, which index ``words``."""

    words: list[bytes]
    codes: np.ndarray
    starts: np.ndarray


def number_words(texts: pa.Array) -> WordBatch:
    """Split texts at ASCII white space, with A-Z in lower case. Words are UTF-8 bytes; a null text has none."""
    numbers, parts = _Numbers(), []
    for text in texts.cast(pa.binary()):
        split = (text.as_py() or b"").lower().split()
        parts.append(np.fromiter(map(numbers.__getitem__, split), np.int32, len(split)))
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) for p in parts], out=starts[1:])
    return WordBatch(list(numbers), np.concatenate(parts) if parts else np.zeros(0, np.int32), starts)


def sum_by_text(values: np.ndarray, batch: WordBatch) -> np.ndarray:
    """For each text the sum over its words of ``values`` (one entry for each distinct word); 0 for a text without words."""
    sums = np.zeros(len(batch.starts) - 1, np.float64)
    filled = np.flatnonzero(np.diff(batch.starts))
    if len(filled):
        sums[filled] = np.add.reduceat(values[batch.codes].astype(np.float64, copy=False), batch.starts[filled])
    return sums


class Letters(NamedTuple):
    """The characters of many words in a row, each word after a space, with one more space at the end."""

    points: np.ndarray
    #: Which word a character belongs to; the space after a word counts as its last character.
    word: np.ndarray
    #: How many characters of the word, the space before it included, stand before this one.
    depth: np.ndarray


def spell(words: list[bytes]) -> Letters:
    """Code points of the words in lower case."""
    text = f" {b' '.join(words).decode('utf-8', 'replace').lower()} " if words else " "
    return place_letters(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"))


def place_letters(points: np.ndarray) -> Letters:
    """Find the words in characters that begin and end with a space and have one between words."""
    gaps = np.flatnonzero(points == 32)
    word = np.cumsum(points == 32) - 1
    word[gaps] -= 1
    before = np.maximum(word, 0)
    depth = np.arange(len(points)) - gaps[before]
    depth[0] = 0
    return Letters(points, word, depth)


def gram_hashes(letters: Letters, longest: int) -> list[np.ndarray]:
    """``hashes[k - 1][i]`` stands for the ``k`` characters that end at ``i``; it means nothing where fewer belong to the word."""
    hashes = [letters.points.astype(np.uint64) + np.uint64(1)]
    for _ in range(longest - 1):
        longer = hashes[0].copy()
        longer[1:] += hashes[-1][:-1] * np.uint64(0x9E3779B97F4A7C15)
        hashes.append(longer)
    return hashes
