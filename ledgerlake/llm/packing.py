"""Packing tokenised documents into training windows: best-fit decreasing with a segment tree.

Documents longer than a window are first cut into full windows; only the remainders need packing. Remainders are placed
in order of falling length, each into the open window that it fits most tightly.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession

#: How a byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens whose remainders a task holds and packs together.
POOL_TOKENS = 1 << 22
#: Sequence ids leave this many bits to the sequences of one task.
TASK_BITS = 36


def _byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in a byte-level vocabulary: printable ones for themselves, the rest in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer read from a ``tokenizer.json`` file; gives the ids that the file defines.

    Added tokens, such as an end-of-text mark, are recognised where their string occurs in a text.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a small driver-side file to all executors; returns the name to pass to ``SparkFiles.get``."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


class OpenWindows:
    """Open windows by remaining capacity: a segment tree over capacities finds the tightest one that fits.

    A node holds how many open windows lie below it, so a search walks down from the root in ``log2(capacity)`` steps.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return ``(room, window)`` with the least room of at least ``size``, or None."""
        node = self.leaves + size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece, and the number of windows. Lengths are from 1 to ``capacity``."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_windows, used = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        found = open_windows.take(size)
        if found is None:
            found = (capacity, used)
            used += 1
        room, window[i] = found
        offset[i] = capacity - room
        if room > size:
            open_windows.add(room - size, int(window[i]))
    return window, offset, used


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, separator: int = 0) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``, any others) into sequences of at most ``capacity`` tokens.

    A document is its text's tokens followed by ``separator``; a null text counts as empty, so every row gives at least
    one token. Returns one row for each piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``token_ids`` (binary, four little-endian bytes for each token), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence. Sequences are filled without gaps from offset 0. Rows repeated in the input are packed as often as they
    occur. Each task packs its own documents, so no text is moved, and a lost task repeats with the same sequence ids.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shipped = ship_file(docs.sparkSession, tokenizer_path)
    names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(SparkFiles.get(shipped))
        next_id = TaskContext.get().partitionId() << TASK_BITS

        def rows(pieces: list[tuple], windows: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
            ids, starts, tokens, totals = zip(*pieces, strict=True)
            columns = [
                pa.array(ids, ids_type),
                pa.array(starts, pa.int64()),
                pa.array([len(t) // 4 for t in tokens], pa.int64()),
                pa.array(tokens, pa.binary()),
                pa.array(totals, pa.int64()),
                pa.array(windows + next_id),
                pa.array(offsets),
            ]
            return pa.RecordBatch.from_arrays(columns, names)

        def packed(pieces: list[tuple]) -> tuple[pa.RecordBatch, int]:
            lengths = np.array([len(p[2]) // 4 for p in pieces])
            windows, offsets, used = best_fit_decreasing(lengths, capacity)
            return rows(pieces, windows, offsets), used

        ids_type, remainders, held = None, [], 0
        for batch in batches:
            ids_type = batch.column("doc_id").type
            full: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoding.encode(text.as_py() or "", allowed_special="all")
                ids.append(separator)
                data, total = np.array(ids, "<u4").tobytes(), len(ids)
                whole = total // capacity * capacity
                full += [(doc_id, at, data[4 * at : 4 * (at + capacity)], total) for at in range(0, whole, capacity)]
                if total > whole:
                    remainders.append((doc_id, whole, data[4 * whole :], total))
                    held += total - whole
                if len(full) >= 4096:
                    yield rows(full, np.arange(len(full)), np.zeros(len(full), np.int64))
                    next_id += len(full)
                    full = []
                if held >= POOL_TOKENS:
                    out, used = packed(remainders)
                    yield out
                    next_id += used
                    remainders, held = [], 0
            if full:
                yield rows(full, np.arange(len(full)), np.zeros(len(full), np.int64))
                next_id += len(full)
        if remainders:
            yield packed(remainders)[0]

    schema = f"doc_id {id_type}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
