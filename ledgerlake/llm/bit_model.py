"""A model of how words are spelled, bit by bit: logistic mixing of hashed-context predictors.

Each bit of a word's bytes is predicted in several contexts: the last one to four bytes, and the word so far. Every
context has counts of zeros and ones in a hashed table. Their log-odds are weighted by a gate (the place of the bit and how
many contexts are known), and a last table refines the mixed probability by how such predictions turned out before.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ledgerlake.llm.words import gram_hashes, place_letters

#: Hash slots of each context have this many bits.
SLOT_BITS = 18
CONTEXTS = 5
SLOTS = CONTEXTS << SLOT_BITS
GATES = 8 * (CONTEXTS + 1)
#: Steps of the refining table over log-odds from -8 to 8.
STEPS = 33
#: Words predicted at a time, to bound memory.
SLICE = 1 << 12
#: Predictions between two corrections of the weights.
STRIDE = 1 << 14


class Bits(NamedTuple):
    """All bits of some words, in order: what each is, the slots of its contexts, its place in the byte, its word."""

    value: np.ndarray
    slots: np.ndarray
    place: np.ndarray
    word: np.ndarray


def spell_bits(words: list[bytes]) -> Bits:
    """The bits of the words' bytes and of the space after each."""
    letters = place_letters(np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8))
    hashes = gram_hashes(letters, CONTEXTS - 1)
    at = np.flatnonzero(letters.word >= 0)
    depth = letters.depth[at]
    powers = np.cumprod(np.full(int(depth.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    running = np.cumsum(letters.points.astype(np.uint64) * powers[np.minimum(letters.depth, len(powers) - 1)])
    history = [hashes[0][at - 1]]
    for k in range(1, CONTEXTS - 1):
        history.append(np.where(depth > k, hashes[k][at - 1], history[-1]))
    history.append(running[at - 1] - running[at - depth] + depth.astype(np.uint64))
    byte = letters.points[at].astype(np.int64)
    nodes = ((byte | 256)[:, None] >> np.arange(8, 0, -1)).astype(np.uint64)
    slots = np.empty((CONTEXTS, 8 * len(at)), np.int32)
    for k, context in enumerate(history):
        mixed = ((context * np.uint64(0xD6E8FEB86659FD93))[:, None] ^ (nodes * np.uint64(0xC2B2AE3D27D4EB4F))) * np.uint64(0x9E3779B97F4A7C15)
        slots[k] = (mixed >> np.uint64(64 - SLOT_BITS)).ravel() + np.uint64(k << SLOT_BITS)
    value = (byte[:, None] >> np.arange(7, -1, -1) & 1).astype(np.float32)
    return Bits(value.ravel(), slots, np.tile(np.arange(8), len(at)), np.repeat(letters.word[at], 8))


def count_bits(words: list[bytes]) -> np.ndarray:
    """How often a zero and a one occur in each slot, over distinct words."""
    counts = np.zeros(SLOTS * 2, np.int64)
    for start in range(0, len(words), SLICE):
        bits = spell_bits(words[start : start + SLICE])
        one = bits.value.astype(np.int64)
        for slots in bits.slots:
            np.add.at(counts, slots * np.int64(2) + one, 1)
    return counts.reshape(-1, 2).T.astype(np.float32, order="C")


def _odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + np.float32(0.3)) / (zeros + np.float32(0.3)))


def _gate(odds: Sequence[np.ndarray], place: np.ndarray) -> np.ndarray:
    return place * (CONTEXTS + 1) + sum((o != 0).view(np.int8) for o in odds)


class BitModel:
    """Counts by slot, weights of the contexts by gate, and the refining table."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.odds = _odds(counts[0], counts[1])
        self.weights = np.full((GATES, CONTEXTS), 0.3, np.float32)
        # Before any outcome is known, a probability stands for itself.
        expected = 1 / (1 + np.exp(-np.linspace(-8, 8, STEPS)))
        self.refined = np.repeat(np.stack([1 - expected, expected])[:, None], GATES, axis=1)

    def _mixed(self, odds: Sequence[np.ndarray], gate: np.ndarray) -> np.ndarray:
        return np.clip(sum(self.weights[:, k].take(gate) * o for k, o in enumerate(odds)), -8, 8)

    def learn(self, parts: Iterator[list[bytes]]) -> None:
        """Go through words once, correcting the weights after every few predictions.

        Each word is predicted as if it were new: its own bits are taken out of the counts first.
        """
        speed = np.full((GATES, CONTEXTS), 1e-6)
        zeros, ones = self.counts
        for words in parts:
            for start in range(0, len(words), SLICE):
                bits = spell_bits(words[start : start + SLICE])
                for at in range(0, len(bits.value), STRIDE):
                    some = slice(at, at + STRIDE)
                    value = bits.value[some]
                    odds = [_odds(np.maximum(zeros.take(s[some]) - (1 - value), 0), np.maximum(ones.take(s[some]) - value, 0)) for s in bits.slots]
                    gate = _gate(odds, bits.place[some])
                    mixed = self._mixed(odds, gate)
                    error = value - 1 / (1 + np.exp(-mixed))
                    step = np.stack([np.bincount(gate, error * o, GATES) for o in odds], axis=1)
                    step /= np.maximum(np.bincount(gate, minlength=GATES), 1)[:, None]
                    speed += step**2
                    self.weights += (0.05 * step / np.sqrt(speed)).astype(np.float32)
                    cell = gate * STEPS + np.rint((mixed + 8) * 2).astype(np.int64)
                    hit = np.bincount(cell, value, GATES * STEPS)
                    self.refined += np.stack([np.bincount(cell, minlength=GATES * STEPS) - hit, hit]).reshape(self.refined.shape)

    def word_logs(self, words: list[bytes]) -> np.ndarray:
        """Base-10 logarithm of the probability that each word is spelled as it is."""
        out = np.zeros(len(words))
        refined = (self.refined[1] / self.refined.sum(axis=0)).astype(np.float32).ravel()
        for start in range(0, len(words), SLICE):
            part = words[start : start + SLICE]
            bits = spell_bits(part)
            odds = [self.odds.take(s) for s in bits.slots]
            gate = _gate(odds, bits.place)
            mixed = self._mixed(odds, gate)
            one = (1 / (1 + np.exp(-mixed)) + refined[gate * STEPS + np.rint((mixed + 8) * 2).astype(np.int64)]) / 2
            out[start : start + len(part)] = np.bincount(bits.word, np.log10(np.where(bits.value > 0, one, 1 - one)), len(part))
        return out
