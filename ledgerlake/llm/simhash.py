"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints within ``max_bits`` of each other have a common value within half that distance of both. So every
fingerprint stands for all values in its half-radius ball, and fingerprints that share one are linked. The values are
never written out one by one: they are dealt to tasks by their leading bits, and each task makes the values that fall
to it. Where very many fingerprints crowd around one value, the values themselves become the key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import keep_documents, materialise, row_mark, same
from ledgerlake.operators.components import connected_components

BITS = 64
#: Fingerprints that one task compares at a time; larger buckets are dealt out by single values.
BUCKET_ROWS = 1 << 16
SEED = 42


def fingerprint(text: str | None, words: int, seed: int = SEED) -> int:
    """SimHash of a text: a bit is set if more than half of the hashes of its word shingles have it."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(tokens) <= words:
        return digest(b" ".join(tokens), seed)
    shingles = zip(*(tokens[i:] for i in range(words)), strict=False)
    hashes = np.array([digest(b" ".join(s), seed) for s in shingles], dtype="<u8")
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``row_mark`` and ``fingerprint`` (a long with the same 64 bits) for each row of ``docs``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_mark"), pa.array(values.view(np.int64))], ["doc_id", "row_mark", "fingerprint"])

    return docs.select("doc_id", row_mark().alias("row_mark"), "text").mapInArrow(run, f"doc_id {id_type}, row_mark long, fingerprint long")


def flips(width: int, most: int) -> np.ndarray:
    """All ``width``-bit masks with at most ``most`` bits set."""
    return np.array([sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(width), n)], dtype=np.uint64)


def _leading_bits(count: int, radius: int) -> int:
    """The fewest leading bits that leave buckets of about half the allowed size."""
    for bits in range(8, 30):
        if count * len(flips(bits, radius)) <= (BUCKET_ROWS // 2) << bits:
            return bits
    return 30


def _star(values: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """The smallest reachable owner of each owner, when owners with an equal value are linked."""
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(values)]))
    label = np.arange(size)
    while True:
        lowest = np.minimum.reduceat(label[owners], starts)
        lower = label.copy()
        np.minimum.at(lower, owners, lowest[group])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def link_bucket(key: int, prints: np.ndarray, leading: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints with a common half-radius value whose ``leading`` first bits are ``key``.

    Returns each linked fingerprint with the representative of its group: no more links than fingerprints.
    """
    width, radius = BITS - leading, max_bits // 2
    prints = np.unique(prints)
    spent = np.bitwise_count((prints >> np.uint64(width)) ^ np.uint64(key))
    low = prints & np.uint64((1 << width) - 1)
    values, owners = [], []
    for used in range(radius + 1):
        chosen = np.flatnonzero(spent == used)
        masks = flips(width, radius - used)
        values.append((low[chosen, None] ^ masks).ravel())
        owners.append(np.repeat(chosen, len(masks)))
    values, owners = np.concatenate(values), np.concatenate(owners)
    ordered = np.sort(values)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return prints[:0], prints[:0]
    coarse = np.zeros(1 << 16, bool)
    coarse[(shared & np.uint64(0xFFFF)).astype(np.int64)] = True
    likely = np.flatnonzero(coarse[(values & np.uint64(0xFFFF)).astype(np.int64)])
    likely = likely[np.isin(values[likely], shared)]
    label = _star(values[likely], owners[likely], len(prints))
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return prints[linked], prints[label[linked]]


def link_fingerprints(prints: DataFrame, max_bits: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct longs in column ``fingerprint`` differing in at most ``max_bits`` bits.

    ``max_bits`` is even. Not every close pair is returned, but every close pair is connected by links.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    radius = max_bits // 2
    leading = _leading_bits(prints.count(), radius)
    top = F.shiftrightunsigned("fingerprint", BITS - leading)
    keys = F.explode(F.array(*(F.lit(int(m)).cast("long") for m in flips(leading, radius))))
    dealt = prints.select("fingerprint", keys.alias("flip")).select(top.bitwiseXOR(F.col("flip")).alias("key"), "fingerprint")
    crowded = materialise(dealt.groupBy("key").count().filter(F.col("count") > bucket_rows).select("key"))

    def in_bucket(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        a, b = link_bucket(int(group[0]), rows["fingerprint"].to_numpy(np.int64).view(np.uint64), leading, max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    if crowded.isEmpty():
        return dealt.groupBy("key").applyInPandas(in_bucket, "a long, b long")
    links = dealt.join(crowded, "key", "left_anti").groupBy("key").applyInPandas(in_bucket, "a long, b long")

    def single_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = BITS - leading
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                own = part["fingerprint"].to_numpy(np.int64).view(np.uint64)
                key = part["key"].to_numpy(np.int64).view(np.uint64)
                spent = np.bitwise_count((own >> np.uint64(width)) ^ key)
                for used in range(radius + 1):
                    mine, masks = spent == used, flips(width, radius - used)
                    low = own[mine] & np.uint64((1 << width) - 1)
                    whole = ((key[mine] << np.uint64(width)) | low)[:, None] ^ masks
                    yield pd.DataFrame({"value": whole.ravel().view(np.int64), "a": np.repeat(own[mine], len(masks)).view(np.int64)})

    spread = dealt.join(crowded, "key", "left_semi").mapInPandas(single_values, "value long, a long")
    lowest = materialise(spread.groupBy("value").agg(F.min("a").alias("b"), F.max("a").alias("other")).filter("b < other").select("value", "b"))
    return links.unionByName(spread.join(lowest, "value").filter("a <> b").select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``, any others): its near-duplicate group.

    Returns ``doc_id``, ``row_mark``, ``fingerprint`` (16 hexadecimal digits), ``component_id``, the smallest
    ``doc_id`` reachable over links between fingerprints that differ in at most ``max_bits`` bits, and ``group``, a
    number that tells groups apart even where ids repeat. Texts are compared
    by shingles of ``words`` words with A-Z in lower case. Null and blank texts have fingerprint zero, which links
    like any other. A null id takes part but is never the smallest, unless a group has no other.
    """
    rows = materialise(fingerprints(docs, words))
    distinct = materialise(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits), "a", "b")
    member = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")
    )
    member = materialise(member)
    smallest = materialise(member.groupBy("group").agg(F.min("first_id").alias("component_id")))
    named = materialise(member.join(smallest, "group").select("fingerprint", "group", "component_id"))
    return rows.join(named, "fingerprint").select(
        "doc_id", "row_mark", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "group"
    )


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group, the one with the smallest id; columns unchanged."""
    groups = near_duplicate_groups(docs, words, max_bits).filter(same(F.col("doc_id"), F.col("component_id")))
    return keep_documents(docs, groups.groupBy("group").agg(F.first("doc_id").alias("doc_id"), F.min("row_mark").alias("row_mark")))
