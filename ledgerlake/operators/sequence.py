"""Ordered processing within keys that stays balanced when one key holds a large share of the rows.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one task. Here rows are instead
range-partitioned on ``(key, order)``, so a hot key is spread over several partitions ("chunks") in order.
Previous/next values and positions are computed inside each chunk, and the rows at chunk edges are completed from
a small table with one row per (key, chunk): its first row, last row and row count. That table has at most
``#keys + #partitions`` rows, and the window over it per key sees at most one row per partition.

The range-partitioned rows are checkpointed to the shared checkpoint folder (``spark.checkpoint.dir``), which also
cuts the lineage before the chunk-level steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import ensure_checkpoint_dir

_CHUNK = "__chunk"
_POS = "__pos"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordered_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    prev_cols: Sequence[str] = (),
    next_cols: Sequence[str] = (),
    position: str | None = None,
    partitions: int | None = None,
    running_count: tuple[str, str] | None = None,
    later_min: tuple[str, str] | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` (the neighbouring rows' values within the key, by ``order``) and,
    if ``position`` is given, the 1-based position of each row within its key. ``running_count=(flag, name)`` adds
    ``name``, the number of rows up to and including this one, within the key, whose boolean ``flag`` is true.
    ``later_min=(value, name)`` adds ``name``, the smallest ``value`` of all later rows within the key.

    ``order`` must be unique within a key. With no ``keys`` the whole table is one sequence.
    """
    keys = list(keys)
    ensure_checkpoint_dir(df.sparkSession)
    # The chunk of a row depends on range bounds sampled from the input, and the input's row order after a shuffle
    # is not fixed; materialising the ranged rows once makes every branch below see the same chunks.
    ranged = (
        df.repartitionByRange(_partitions(df, partitions), *[F.col(k) for k in keys], F.col(order))
        .withColumn(_CHUNK, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    w = Window.partitionBy(*keys, _CHUNK).orderBy(order)
    local = ranged.withColumn(_POS, F.row_number().over(w))
    for c in prev_cols:
        local = local.withColumn(f"prev_{c}", F.lag(c).over(w))
    for c in next_cols:
        local = local.withColumn(f"next_{c}", F.lead(c).over(w))
    if running_count:
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = local.withColumn("__run", F.sum(F.col(running_count[0]).cast("long")).over(upto))
    if later_min:
        local = local.withColumn("__later", F.min(later_min[0]).over(w.rowsBetween(1, Window.unboundedFollowing)))

    edge_aggs: list[Column] = [F.count(F.lit(1)).alias("__cnt")]
    if running_count:
        edge_aggs.append(F.sum(F.col(running_count[0]).cast("long")).alias("__flags"))
    if later_min:
        edge_aggs.append(F.min(later_min[0]).alias("__least"))
    if next_cols:
        edge_aggs.append(F.min_by(F.struct(*[F.col(c) for c in next_cols]), F.col(order)).alias("__head"))
    if prev_cols:
        edge_aggs.append(F.max_by(F.struct(*[F.col(c) for c in prev_cols]), F.col(order)).alias("__tail"))
    chunks = ranged.groupBy(*keys, _CHUNK).agg(*edge_aggs)
    wc = Window.partitionBy(*keys).orderBy(_CHUNK) if keys else Window.orderBy(_CHUNK)
    edge_cols: list[Column] = [F.col(k) for k in keys] + [F.col(_CHUNK), F.col("__cnt")]
    edge_cols.append(
        F.coalesce(F.sum("__cnt").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset")
    )
    if next_cols:
        edge_cols.append(F.lead("__head").over(wc).alias("__next_head"))
    if prev_cols:
        edge_cols.append(F.lag("__tail").over(wc).alias("__prev_tail"))
    if running_count:
        before = wc.rowsBetween(Window.unboundedPreceding, -1)
        edge_cols.append(F.coalesce(F.sum("__flags").over(before), F.lit(0)).alias("__flag_offset"))
    if later_min:
        edge_cols.append(F.min("__least").over(wc.rowsBetween(1, Window.unboundedFollowing)).alias("__later_chunks"))
    edges = chunks.select(*edge_cols)
    renamed = {k: f"__edge_{i}" for i, k in enumerate(keys)}
    edges = edges.select(*[F.col(k).alias(renamed[k]) for k in keys], *[c for c in edges.columns if c not in renamed])
    edges = edges.withColumnRenamed(_CHUNK, "__edge_chunk")
    cond = F.col(_CHUNK) == F.col("__edge_chunk")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(renamed[k]))
    out = local.join(edges, cond, "inner").drop("__edge_chunk", *renamed.values())
    for c in prev_cols:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col(_POS) == 1, F.col(f"__prev_tail.{c}")).otherwise(F.col(f"prev_{c}"))
        )
    for c in next_cols:
        out = out.withColumn(
            f"next_{c}", F.when(F.col(_POS) == F.col("__cnt"), F.col(f"__next_head.{c}")).otherwise(F.col(f"next_{c}"))
        )
    if position:
        out = out.withColumn(position, (F.col("__offset") + F.col(_POS)).cast("long"))
    helper = [_CHUNK, _POS, "__cnt", "__offset"]
    if running_count:
        out = out.withColumn(running_count[1], (F.col("__flag_offset") + F.coalesce(F.col("__run"), F.lit(0))).cast("long"))
        helper += ["__run", "__flag_offset"]
    if later_min:
        out = out.withColumn(later_min[1], F.least("__later", "__later_chunks"))
        helper += ["__later", "__later_chunks"]
    if next_cols:
        helper.append("__next_head")
    if prev_cols:
        helper.append("__prev_tail")
    return out.drop(*helper)


def rank_descending(
    df: DataFrame,
    value: str,
    rank_col: str,
    keys: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """``rank()`` over ``value`` descending within ``keys`` (ties share a rank and leave a gap), computed without
    moving a large group into one partition.

    Rows are ordered by value and numbered in range chunks; a row's rank is the smallest number within its value. A
    row hash breaks ties in the ordering so that range partitioning can split a value shared by many rows. NULL values
    rank last, and NULL keys form a group.
    """
    keys = list(keys)
    falling = F.struct(F.col(value).isNull().alias("n"), (-F.col(value)).alias("v"), F.xxhash64(*df.columns).alias("h"))
    numbered = ordered_within_key(df.withColumn("__order", falling), keys, "__order", position="__n", partitions=partitions)
    groups = [*keys, value]
    firsts = numbered.groupBy(*(F.col(g).alias(f"__same_{i}") for i, g in enumerate(groups))).agg(F.min("__n").alias(rank_col))
    same = F.lit(True)
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"__same_{i}"))
    return numbered.join(firsts, same).select(*df.columns, F.col(rank_col).cast("int").alias(rank_col))


def smaller_values(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Each distinct ``value`` within ``key``, with ``smaller``, the number of rows of the key whose value is smaller.

    Nulls count as the largest value. Rows are counted by value before anything is sorted. The values are dealt into ranges,
    and each range adds the counts of the ranges before it, so one key may hold all rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    counted = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("__rows"))
    rising = F.asc_nulls_last(value)
    # Stored, because ranges are drawn from a sample and may differ when they are drawn again.
    placed = counted.repartitionByRange(F.col(key), rising).withColumn(_CHUNK, F.spark_partition_id()).checkpoint(eager=True)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    chunks = placed.groupBy(F.col(key).alias("__key"), F.col(_CHUNK).alias("__at")).agg(F.sum("__rows").alias("__sum"))
    chunks = chunks.withColumn("__earlier", F.sum("__sum").over(before.partitionBy("__key").orderBy("__at")))
    inside = F.sum("__rows").over(before.partitionBy(key, _CHUNK).orderBy(rising))
    joined = placed.withColumn("__inside", inside).join(chunks, F.col(key).eqNullSafe(F.col("__key")) & (F.col(_CHUNK) == F.col("__at")))
    return joined.select(key, value, (F.coalesce("__earlier", F.lit(0)) + F.coalesce("__inside", F.lit(0))).alias("smaller"))
