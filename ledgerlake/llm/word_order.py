"""Which word comes next: logistic mixing of hashed-context predictors over the bits of words' codes.

Every word has a binary code. Each bit of it is predicted from how often it was 0 or 1 in texts of the same topic, after the
word before, and after the two words before. The log-odds of these predictors are added up under weights that a gate chooses:
the place of the bit, and how well its contexts are known. A last table refines the sum by how such predictions turned out
before. Bits make the codes' probabilities add up to 1 even where contexts share a slot. Words with the same code share its
probability by their counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from copy import copy
from typing import NamedTuple

import numpy as np

CODE_BITS = 14
CODES = 1 << CODE_BITS
#: Hash slots of each context length have this many bits; each slot counts zeros and ones.
SLOT_BITS, CONTEXTS = 21, 2
CELLS = CONTEXTS << (SLOT_BITS + 1)
#: How many observations the prediction of the shorter context is worth.
TRUST = 4.0
#: A context is unknown, or has been seen once, a few times, or often: at least so many times.
KNOWN, SEEN = 4, (1, 2, 9)
#: Gates of one place in the code, and of all.
SHADES = KNOWN**CONTEXTS
GATES = CODE_BITS * SHADES
#: How fast weights are corrected at first.
RATE = 0.1
#: Weights of the predictors before any correction: the topic, and each context.
FIRST_WEIGHTS = [0.5, 0.3, 0.4]
#: Keeps odds finite.
TINY = np.float32(1e-6)
#: Steps of the refining table over log-odds from -8 to 8, and how many outcomes its first guess is worth.
STEPS, GUESS = 33, 20.0
#: Tokens at a time while the weights are corrected, which happens after each bit of so many.
SLICE = 1 << 14
#: Tokens among which the same words in the same order are predicted once.
SHARED = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)
_EDGE = np.uint64(0xD6E8FEB86659FD93)


class Bits(NamedTuple):
    """One bit of some tokens' codes."""

    #: Place of the bit in the code, the first being 0.
    level: int
    #: The branch of the code tree that each token takes here.
    node: np.ndarray
    #: For each context the slot that counts this bit.
    slots: list[np.ndarray]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A hash for each word, and a last one for the end of a text."""
    return np.append(np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) * _MIX, _EDGE)


def word_codes(hashes: np.ndarray) -> np.ndarray:
    """The code of each word: the first bits of its hash."""
    return (hashes >> np.uint64(64 - CODE_BITS)).astype(np.int64)


def _contexts(hashes: np.ndarray, starts: np.ndarray, size: int) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """``size`` tokens at a time, and for each context where in its slots each of them begins."""
    before = np.r_[_EDGE, hashes[:-1]]
    before[starts[:-1]] = _EDGE
    earlier = np.r_[_EDGE, before[:-1]]
    earlier[starts[:-1]] = _EDGE
    for at in range(0, len(hashes), size):
        some = slice(at, min(at + size, len(hashes)))
        places = []
        for context in (before[some], (before[some] ^ (earlier[some] >> np.uint64(7))) * _MIX):
            mixed = (context ^ (context >> np.uint64(32))) * _MIX
            places.append((mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
        yield some, places


def _bits(codes: np.ndarray, places: list[np.ndarray]) -> Iterator[Bits]:
    leaf = codes | CODES
    for level in range(CODE_BITS):
        node = leaf >> (CODE_BITS - 1 - level)
        # The nodes of the code tree are scattered over the slots from where the context begins.
        place = ((node >> 1).view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        yield Bits(level, node, [(p ^ place) + (k << SLOT_BITS) if k else p ^ place for k, p in enumerate(places)])


def count_order(hashes: np.ndarray, starts: np.ndarray, topic: np.ndarray, total: np.ndarray) -> None:
    """Add the tokens of texts, ends included, to ``total``: ``CELLS`` counts of bits, then ``CODES`` of codes for each topic."""
    if not len(hashes):
        return
    for some, places in _contexts(hashes, starts, SLICE):
        for bits in _bits(word_codes(hashes[some]), places):
            for slots in bits.slots:
                np.add.at(total, slots * 2 + (bits.node & 1), 1)
    total[CELLS:] += np.bincount(topic * CODES + word_codes(hashes), minlength=len(total) - CELLS)


class OrderModel:
    """Counts of bits, the predictors' weights for each gate, and the refining table."""

    def __init__(self, total: np.ndarray):
        #: Zeros and ones of each slot side by side, as the two parts of one number, so that they are fetched together.
        self.seen = total[:CELLS].astype(np.float32).view(np.complex64)
        by_topic = total[CELLS:].reshape(-1, CODES).astype(np.float64)
        self.code_counts = by_topic
        every = self._tree(by_topic.sum(axis=0))
        second = np.concatenate([self._second(self._tree(own), every) for own in by_topic]).astype(np.float32)
        #: Probability that a node's second branch is taken, for each topic, and its log-odds, also as two parts of one number.
        self.second = np.stack([second, np.log((second + TINY) / (1 - second + TINY))], axis=1).view(np.complex64).ravel()
        self.weights = np.repeat(np.float32(FIRST_WEIGHTS)[:, None], GATES, axis=1)
        expected = 1 / (1 + np.exp(-np.linspace(-8, 8, STEPS)))
        self.refined = GUESS * np.repeat(np.stack([1 - expected, expected])[:, None], GATES, axis=1)

    def fresh_copy(self) -> OrderModel:
        """A model with the same counts whose weights can be corrected without changing this one's."""
        other = copy(self)
        other.weights, other.refined = self.weights.copy(), self.refined.copy()
        return other

    @staticmethod
    def _tree(leaves: np.ndarray) -> np.ndarray:
        tree = np.r_[np.zeros(CODES), leaves]
        for level in range(CODE_BITS - 1, -1, -1):
            nodes = np.arange(1 << level, 2 << level)
            tree[nodes] = tree[2 * nodes] + tree[2 * nodes + 1]
        return tree

    @staticmethod
    def _second(own: np.ndarray, every: np.ndarray) -> np.ndarray:
        overall = every[1::2] / np.maximum(every[:CODES], 1)
        overall[0] = 0
        return np.clip((own[1::2] + TRUST * overall) / (own[:CODES] + TRUST), 1e-6, 1 - 1e-6)

    def _predict(self, bits: Bits, topic: np.ndarray, own: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Log-odds of a 1 by each predictor, the gates counted from the first of this place in the code, and the mixed log-odds."""
        second = self.second.take(topic * CODES + (bits.node >> 1))
        chance, odds, shade = second.real, [second.imag], np.zeros(len(second), np.int8)
        one = own * (bits.node & 1).astype(np.float32)
        zero = own - one
        for slots in bits.slots:
            seen = self.seen.take(slots)
            ones, zeros = np.maximum(seen.imag - one, 0), np.maximum(seen.real - zero, 0)
            every, guess = ones + zeros, np.float32(TRUST) * chance
            shade = shade * np.int8(KNOWN) + sum((every >= least).view(np.int8) for least in SEEN)
            ones += guess
            zeros += np.float32(TRUST) - guess
            chance = ones / (ones + zeros)
            odds.append(np.log(ones / (zeros + TINY)))
        shade = shade.astype(np.int64)
        weights = self.weights[:, bits.level * SHADES : (bits.level + 1) * SHADES]
        mixed = sum(weights[k].take(shade) * o for k, o in enumerate(odds))
        return odds, shade, np.clip(mixed, -8, 8)

    def learn(self, hashes: np.ndarray, starts: np.ndarray, topic: np.ndarray, speed: np.ndarray) -> None:
        """Go through counted texts once and correct the weights after every few predictions.

        Each token is predicted as if it were new: it is taken out of its contexts' counts first. ``speed`` has the squared
        corrections so far, in the shape of the weights, and slows later ones down.
        """
        for some, places in _contexts(hashes, starts, SLICE):
            own = np.ones(len(places[0]), np.float32)
            for bits in _bits(word_codes(hashes[some]), places):
                odds, shade, mixed = self._predict(bits, topic[some], own)
                one = (bits.node & 1).astype(np.float32)
                error = one - 1 / (1 + np.exp(-mixed))
                # All these bits have one place in the code, and so neighbouring gates.
                gates = slice(bits.level * SHADES, (bits.level + 1) * SHADES)
                cell = shade * STEPS + np.rint((mixed + 8) * 2).astype(np.int64)
                every, hit = (np.bincount(cell, w, SHADES * STEPS).reshape(SHADES, STEPS) for w in (None, one))
                step = np.stack([np.bincount(shade, error * o, SHADES) for o in odds]) / np.maximum(every.sum(axis=1), 1)
                speed[:, gates] += step**2
                self.weights[:, gates] += (RATE * step / np.sqrt(speed[:, gates])).astype(np.float32)
                self.refined[:, gates] += np.stack([every - hit, hit])

    def code_chances(self, hashes: np.ndarray, starts: np.ndarray, topic: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Probability of each token's code after the words before it.

        ``own`` is 1 for tokens that are themselves among the counts, from which they are then taken out, and otherwise 0.
        """
        refined = (self.refined[1] / self.refined.sum(axis=0)).astype(np.float32).reshape(CODE_BITS, -1)
        out = np.empty(len(hashes))
        for some, places in _contexts(hashes, starts, SHARED):
            # All that a prediction depends on, as one number of 64 bits. Sorted, neighbours also share slots.
            key = topic[some].astype(np.int64) << 1 | own[some].astype(np.int64) | word_codes(hashes[some]) << 8
            key = (key | places[1] << (8 + CODE_BITS)).view(np.uint64) | places[0].view(np.uint64) << np.uint64(8 + CODE_BITS + SLOT_BITS)
            order = np.argsort(key)
            key = key[order]
            first = np.r_[True, key[1:] != key[:-1]]
            key = key[first]
            chances = np.concatenate([self._chances(key[at : at + SLICE], refined) for at in range(0, len(key), SLICE)])
            out[some][order] = chances[np.cumsum(first) - 1]
        return out

    def _chances(self, key: np.ndarray, refined: np.ndarray) -> np.ndarray:
        def part(low: int, size: int) -> np.ndarray:
            return (key >> np.uint64(low) & np.uint64((1 << size) - 1)).astype(np.int64)

        own, topic, codes = part(0, 1).astype(np.float32), part(1, 7), part(8, CODE_BITS)
        places, out = [part(8 + CODE_BITS + SLOT_BITS, SLOT_BITS), part(8 + CODE_BITS, SLOT_BITS)], np.ones(len(key))
        for bits in _bits(codes, places):
            _, shade, mixed = self._predict(bits, topic, own)
            one = (1 / (1 + np.exp(-mixed)) + refined[bits.level].take(shade * STEPS + np.rint((mixed + 8) * 2).astype(np.int64))) / 2
            out *= np.where(bits.node & 1, one, 1 - one)
        return out
