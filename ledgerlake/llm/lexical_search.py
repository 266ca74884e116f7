"""Ranked full-text search: the best documents for each of many queries, by the terms that they share.

Documents are reduced to the terms that occur in a query. With each document's terms in order of frequency, rarest first,
documents that begin alike share a path in a tree. Every branch knows how often each term occurs at most in one of its
documents and how short the shortest is, hence the best score to be found there. A query goes down the best branches first
and leaves out those that cannot beat what it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.arrow_text import even_slices, split_words
from ledgerlake.llm.common import materialise

#: ASCII letters and digits belong to terms, with A-Z in lower case, and so does every character beyond ASCII.
LETTERS = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
#: Queries, and bytes of their texts, that are answered in one pass over the documents.
QUERIES_AT_ONCE, BYTES_AT_ONCE = 4096, 64 << 20
#: Documents in a leaf, unless more have the same terms.
LEAF = 8
#: Leaves that are scored together, best first, before the next are held against the results.
LEAVES_AT_ONCE = 64
#: Places for term maxima in each branch. Terms that share one share the larger value: the bound stays right.
SLOTS = 4096


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts, and for each the number of its text."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    letters = bytes(memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]).translate(LETTERS)
    return split_words(pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(letters)))


class Weights(NamedTuple):
    """What scoring needs to know about the collection."""

    #: By term number.
    weights: np.ndarray
    documents: int
    total_terms: int

    def length_terms(self, lengths: np.ndarray) -> np.ndarray:
        """A document's length against the average one, in percent, drawn halfway towards it."""
        return 100 - 50 + (50 * lengths * self.documents) // self.total_terms


def shares(counts: np.ndarray, length_terms: np.ndarray) -> np.ndarray:
    """What each occurrence count adds to a score, before its term's weight. 0 occurrences add 0."""
    return (1_000_000_000 * counts) // (1000 * counts + 20 * length_terms)


def joined_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its end, one range after another."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Branches(NamedTuple):
    """A tree over documents in path order. Branch 0 is the root; the children of a branch follow one another."""

    #: First document, end of the documents, first child, end of the children; a leaf has no children.
    spans: np.ndarray
    #: By slot and branch, the most that a document of the branch has of a term; and its lowest length term.
    maxima: np.ndarray
    shortest: np.ndarray


class Documents:
    """A batch of documents as term numbers and counts, arranged as a tree."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, rarity: np.ndarray, known: Weights) -> None:
        owner = np.repeat(np.arange(len(ids)), sizes)
        order = np.lexsort((rarity[terms], owner))
        ranks = rarity[terms[order]].astype(">u4")
        ends = np.cumsum(sizes)
        paths = [ranks[end - size : end].tobytes() for end, size in zip(ends, sizes, strict=True)]
        places = np.array(sorted(range(len(ids)), key=paths.__getitem__), np.int64)
        self.ids, self.length_terms = ids[places], known.length_terms(lengths[places])
        self.starts = np.concatenate([[0], np.cumsum(sizes[places])])
        moved = np.repeat((ends - sizes)[places] - self.starts[:-1], sizes[places]) + np.arange(len(terms))
        self.terms, self.counts = terms[order][moved], counts[order][moved]
        self.weights = known.weights
        self.branches = self._grow([paths[i] for i in places])

    def _grow(self, paths: list[bytes]) -> Branches:
        spans = [[0, len(paths), 0, 0]]
        for span in spans:  # grows while it is read
            first, end = span[:2]
            if end - first <= LEAF or paths[first] == paths[end - 1]:
                continue
            # Neighbours part where the first and the last of them do; small groups share a leaf.
            depth = next((i for i, (a, b) in enumerate(zip(paths[first], paths[end - 1])) if a != b), min(len(paths[first]), len(paths[end - 1]))) // 4 * 4
            span[2] = len(spans)
            start, group = first, first
            for at in range(first + 1, end + 1):
                if at == end or paths[at][depth : depth + 4] != paths[at - 1][depth : depth + 4]:
                    if at - start > LEAF and group > start:
                        spans.append([start, group, 0, 0])
                        start = group
                    group = at
            spans.append([start, end, 0, 0])
            span[3] = len(spans)
        table = np.array(spans)
        maxima, shortest = np.zeros((SLOTS, len(table)), np.int64), np.zeros(len(table), np.int64)
        leaves = np.flatnonzero(table[:, 3] == 0)
        leaves = leaves[np.argsort(table[leaves, 0])]
        held = np.repeat(leaves, self.starts[table[leaves, 1]] - self.starts[table[leaves, 0]])
        np.maximum.at(maxima.reshape(-1), self.terms % SLOTS * len(table) + held, self.counts)
        shortest[leaves] = np.minimum.reduceat(self.length_terms, table[leaves, 0])
        for branch in range(len(table) - 1, -1, -1):
            if table[branch, 3]:
                children = slice(*table[branch, 2:])
                maxima[:, branch], shortest[branch] = maxima[:, children].max(1), shortest[children].min()
        return Branches(table, maxima, shortest)

    def search(self, query: np.ndarray, asked: np.ndarray, best: Best) -> None:
        """Add to ``best`` what these documents have for the terms of ``query``; ``asked`` marks the same terms."""
        spans, maxima, shortest = self.branches
        slots, weights = query % SLOTS, self.weights[query]
        waiting = [(0, best.least)]
        while waiting:
            branch, bound = waiting.pop()
            if bound < best.least:
                continue
            first, end, child, last = spans[branch]
            if not last:
                best.add(self.ids[first:end], self._scores(np.arange(first, end), asked))
                continue
            bounds = weights @ shares(maxima[slots, child:last], shortest[child:last])
            good = np.flatnonzero(bounds >= best.least)
            good = good[np.argsort(-bounds[good])]
            leaf = spans[good + child, 3] == 0
            waiting += zip((good[~leaf] + child)[::-1].tolist(), bounds[good[~leaf]][::-1].tolist(), strict=True)
            leaves = good[leaf]
            for at in range(0, len(leaves), LEAVES_AT_ONCE):
                some = leaves[at : at + LEAVES_AT_ONCE]
                some = some[bounds[some] >= best.least] + child
                if not len(some):
                    break
                documents = joined_ranges(spans[some, 0], spans[some, 1])
                best.add(self.ids[documents], self._scores(documents, asked))

    def _scores(self, documents: np.ndarray, asked: np.ndarray) -> np.ndarray:
        starts, ends = self.starts[documents], self.starts[documents + 1]
        held = joined_ranges(starts, ends)
        at = np.flatnonzero(asked[self.terms[held]])
        owner = np.searchsorted(np.cumsum(ends - starts), at, "right")
        held = held[at]
        parts = self.weights[self.terms[held]] * shares(self.counts[held], self.length_terms[documents][owner])
        scores = np.zeros(len(documents), np.int64)
        np.add.at(scores, owner, parts)
        return scores


class Best:
    """The ``k`` highest scores above 0 so far; ties go to smaller ids."""

    def __init__(self, k: int) -> None:
        self.k, self.least = k, 1
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.k:
                self.least = int(self.scores[-1])


def term_vectors(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id``, ``length`` (all terms of the text) and the numbers and counts of those in ``vocabulary``.

    Texts without any term are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.string())
        for batch in even_slices(batches):
            words, owners = split_terms(batch.column("text"))
            lengths = np.bincount(owners, minlength=batch.num_rows)
            numbers = pc.fill_null(pc.index_in(words, known), -1).to_numpy().astype(np.int64)
            keys, counts = np.unique((owners * len(vocabulary) + numbers)[numbers >= 0], return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32))
            terms = pa.ListArray.from_arrays(offsets, pa.array((keys % max(len(vocabulary), 1)).astype(np.int32)))
            columns = [batch.column("doc_id"), pa.array(lengths), terms, pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "counts"]).filter(pa.array(lengths > 0))

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<long>")


def _answer(docs: DataFrame, queries: list[pa.Array], k: int) -> DataFrame:
    """``query`` (its place in ``queries``), ``doc_id`` and ``score``: at least the ``k`` best for each."""
    vocabulary = pc.unique(pa.concat_arrays(queries)).drop_null() if queries else pa.array([], pa.string())
    asked = [pc.index_in(terms, vocabulary).to_numpy().astype(np.int64) for terms in queries]
    vectors = materialise(term_vectors(docs, vocabulary.to_pylist()))
    documents, total = vectors.agg(F.count("*"), F.sum("length")).first()
    found = np.zeros(len(vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found[term] = count
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * count + 1))) for count in found.tolist()], np.int64)
    known = Weights(weights, documents, total or 1)
    rarity = np.argsort(np.argsort(found, kind="stable"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in asked]
        mark = np.zeros(len(vocabulary), bool)
        for batch in batches:
            if not batch.num_rows:
                continue
            terms, counts = batch.column("terms"), batch.column("counts")
            sizes = pc.list_value_length(terms).to_numpy().astype(np.int64)
            ids, lengths = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
            tree = Documents(ids, lengths, sizes, terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy(), rarity, known)
            for query, results in zip(asked, best, strict=True):
                mark[query] = True
                tree.search(query, mark, results)
                mark[query] = False
        numbers = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        columns = [np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])] if best else [numbers, numbers]
        yield pa.RecordBatch.from_arrays([pa.array(numbers), *map(pa.array, columns)], ["query", "doc_id", "score"])

    return vectors.filter("doc_id is not null and size(terms) > 0").mapInArrow(run, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that share the weightiest terms with each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` (long) and ``text``, ``items`` has ``item_id`` and ``text``; other columns are not read. Each row of
    ``items`` is a query of its own, also where ids repeat, and each row of ``docs`` a document. A term counts once in a
    query. Null and empty texts have no terms: such a query finds nothing, and such a document is neither found nor counted.
    Documents without an id count in the statistics but are not found. Only scores above 0 are returned; equal ones by
    ascending ``doc_id``. Items are taken in blocks of a bounded size, each with one pass over the documents.
    """
    spark = docs.sparkSession
    asking = materialise(items.select("item_id", "text"))
    rows, size = asking.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(ceil(rows / QUERIES_AT_ONCE), ceil(size / BYTES_AT_ONCE), 1)
    results = []
    for block in range(blocks):
        chosen = asking.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        queries = [pc.unique(split_terms(pa.array([row.text], pa.string()))[0]) for row in chosen]
        names = spark.createDataFrame([(number, row.item_id) for number, row in enumerate(chosen)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        ranked = _answer(docs, queries, k).withColumn("rank", order).filter(F.col("rank") <= k)
        results.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)
