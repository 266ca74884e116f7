"""Exact top-k search by inner product with Fagin's threshold algorithm.

Each block of vectors keeps one list for each dimension, sorted by that component. A query reads the lists that matter
to it from their best end, scores what it meets, and stops as soon as no vector further down can beat its k-th result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of a block of vectors, and of a block of queries: small tables are still dealt to many tasks.
SMALL_BLOCK, LARGE_BLOCK, QUERY_BLOCK = 1 << 10, 1 << 16, 1 << 12


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null where the vector or a component is null or not finite."""
    infinite = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers, filled up with zeros to ``width``."""
    column = vectors.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def threshold_search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, and ids and scores of its ``k`` best vectors other than itself; ties go to smaller ids."""
    size = len(vectors)
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * max(queries.shape[1], 1)
    if largest < 1 << 53:  # doubles hold such sums exactly and multiply much faster
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    lists = np.argsort(-vectors, axis=0, kind="stable")
    falling = np.take_along_axis(vectors, lists, axis=0)
    for number, query in enumerate(queries):
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        met = ids == query_ids[number]
        found, scores, depth = [], [], min(2 * k, size)
        while True:
            fresh = np.zeros(size, bool)
            fresh[lists[:depth, up]] = True
            fresh[lists[size - depth :, down]] = True
            if depth == size:
                fresh[:] = True
            new = np.flatnonzero(fresh & ~met)
            met[new] = True
            found.append(new)
            scores.append(vectors[new] @ query)
            every = np.concatenate(scores)
            if depth == size:
                break
            bound = falling[depth - 1, up] @ query[up] + falling[size - depth, down] @ query[down]
            if len(every) >= k and np.partition(every, len(every) - k)[len(every) - k] > bound:
                break
            depth = min(2 * depth, size)
        rows = np.concatenate(found)
        if len(every) > k:
            good = every >= np.partition(every, len(every) - k)[len(every) - k]
            rows, every = rows[good], every[good]
        best = np.lexsort((ids[rows], -every))[:k]
        yield number, ids[rows[best]], every[best].astype(np.int64)


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, an array of longs whose inner products fit a long. A query never finds its
    own id. Rows without id or vector take no part; of rows with the same id the largest vector counts. Shorter vectors
    are filled up with zeros. Blocks of queries meet blocks of vectors, so that no task holds all of either; each pair
    passes on only its ``k`` best.
    """
    def known(rows: DataFrame) -> DataFrame:
        return rows.filter("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.max("vector").alias("vector"))

    vectors, queries = known(vectors), known(queries)
    total, asked = vectors.count(), queries.count()
    blocks = max(ceil(total / LARGE_BLOCK), min(64, ceil(total / SMALL_BLOCK)), 1)
    query_blocks = max(ceil(asked / QUERY_BLOCK), 1)

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own), every.alias(other))

    def search(found: pa.Table, asking: pa.Table) -> pa.Table:
        columns: tuple[list, list, list] = ([], [], [])
        if found.num_rows and asking.num_rows:
            width = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (found, asking))
            asking_ids = asking["vec_id"].to_numpy()
            for number, ids, scores in threshold_search(matrix(asking["vector"], width), asking_ids, matrix(found["vector"], width), found["vec_id"].to_numpy(), k):
                for column, values in zip(columns, (np.full(len(ids), asking_ids[number]), ids, scores), strict=True):
                    column.append(values)
        joined = [pa.array(np.concatenate(c) if c else np.zeros(0, np.int64), pa.int64()) for c in columns]
        return pa.table(joined, ["query_id", "vec_id", "score"])

    left = dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
    right = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block")
    best = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
