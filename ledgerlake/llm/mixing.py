"""Mixing sources to target weights by entropy balancing.

Every document gets a rate: how often the mix should take it. Of all rates that give each source its target number of
words, entropy balancing takes those closest to one copy of everything, which are exponentials of the document's size
with one parameter for each source. Newton steps on the convex dual find the parameters. They run over counts of
documents by source and size, so each step touches a small table. Rates are then rounded to whole copies.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.common import materialise, row_mark, same

#: Copies of a document at most, and so words of a source over its size.
MOST = 3
#: Documents of one source and size are ranked in so many parts, since a third of all may share both.
PARTS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Adds ``target`` to ``sizes`` (``source``, ``source_size``; one row a source).

    Sources in order of code points, null last, get ``weights`` in turn and share the sum of all sizes by weight. None
    gets more than ``MOST`` times its size; what is over goes to the others by weight. That is a common water level:
    each target is the lesser of its cap and weight times level.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("cap", MOST * F.col("source_size"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    below = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    above = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy())
    levels = weighted.withColumn("level", (everything - below) / above)
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    level = F.max(fits).over(Window.partitionBy())
    return levels.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target")
    )


def _rate(tilt: Column) -> Column:
    return F.least(F.lit(float(MOST)), F.exp(F.least(tilt * F.col("size") / F.col("mean_size"), F.lit(50.0))))


def balance(cells: DataFrame, targets: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Adds ``tilt`` to ``targets``: rates ``exp(tilt * size / mean_size)``, at most ``MOST``, then meet each target.

    ``cells`` counts documents: ``source``, ``size`` above 0, ``documents``. Steps that leave the interval known to hold
    the solution are replaced by halving it.
    """
    shape = cells.groupBy(F.col("source").alias("own")).agg(
        (F.sum(F.col("size") * F.col("documents")) / F.sum("documents")).alias("mean_size"), F.min("size").alias("least_size")
    )
    top = F.lit(log(MOST) * (1 + 1e-12)) * F.col("mean_size") / F.col("least_size")
    full = F.col("target") >= MOST * F.col("source_size") * (1 - 1e-12)
    state = targets.join(shape, same(F.col("source"), F.col("own"))).select(
        "source", "source_size", "target", "mean_size",
        F.when(full, top).otherwise(F.lit(0.0)).alias("tilt"), F.lit(float("-inf")).alias("low"), top.alias("high"),
    )
    keys = state.columns
    state = materialise(state)
    sizes = cells.withColumnRenamed("source", "own")
    while True:
        words = F.col("documents") * F.col("size")
        rate = _rate(F.col("tilt"))
        slope = F.when(rate < MOST, words * F.col("size") / F.col("mean_size") * rate).otherwise(0.0)
        now = state.join(sizes, same(F.col("source"), F.col("own"))).groupBy(*keys).agg(F.sum(words * rate).alias("taken"), F.sum(slope).alias("slope"))
        over = F.col("taken") > F.col("target")
        bounded = now.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt"))).withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high")))
        newton = F.col("tilt") + (F.col("target") - F.col("taken")) / F.col("slope")
        inside = (F.col("slope") > 0) & (newton > F.col("low")) & (newton < F.col("high"))
        error = F.abs(F.col("taken") - F.col("target")) / F.col("target")
        step = F.when(error <= tolerance, F.col("tilt")).when(inside, newton).otherwise((F.greatest("low", F.col("high") - 100) + F.col("high")) / 2)
        moved = materialise(bounded.withColumn("error", error).withColumn("next", step))
        worst = moved.filter((F.col("error") > tolerance) & (F.abs(F.col("next") - F.col("tilt")) > 1e-12)).limit(1).count()
        state = moved.withColumn("tilt", F.col("next")).select(*keys)
        if not worst:
            # Sums of doubles differ in their last digits between runs; the rounded tilt does not.
            return state.withColumn("tilt", F.round("tilt", 9))


def _whole_copies(cells: DataFrame, tilts: DataFrame) -> DataFrame:
    """Adds ``copies`` for all documents of a cell together: rates rounded so that each source stays close to its target.

    Rounding carries the remainder from larger to smaller sizes. What a source then has too few or too many is made
    good from the largest documents that still fit the gap; each pass leaves less than one of them.
    """
    by_size = Window.partitionBy("source").orderBy(F.desc("size"))
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    source = Window.partitionBy("source")
    named = tilts.withColumnRenamed("source", "own")
    rates = cells.join(named, same(F.col("source"), F.col("own"))).withColumn("wanted", F.col("documents") * _rate(F.col("tilt")))
    upto = F.round(F.sum("wanted").over(by_size.rowsBetween(Window.unboundedPreceding, 0)), 6)
    out = rates.withColumn("upto", F.floor(upto + 0.5)).withColumn("copies", F.col("upto") - F.coalesce(F.lag("upto").over(by_size), F.lit(0)))
    out = out.withColumn("copies", F.least("copies", MOST * F.col("documents")))
    for _ in range(4):
        out = out.withColumn("gap", F.round(F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)).cast("long"))
        spare = F.when(F.col("gap") > 0, MOST * F.col("documents") - F.col("copies")).otherwise(F.col("copies"))
        out = out.withColumn("spare", F.when(F.col("size") <= F.abs("gap"), spare).otherwise(F.lit(0)))
        used = F.coalesce(F.sum(F.col("spare") * F.col("size")).over(before), F.lit(0))
        change = F.greatest(F.lit(0), F.least(F.col("spare"), F.floor((F.abs("gap") - used) / F.col("size"))))
        out = out.withColumn("copies", F.col("copies") + F.signum("gap").cast("long") * change)
    return out.select("source", "size", "documents", "copies")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How many copies of each row of ``docs`` (``doc_id``, ``text``, ``source``, any others) the mix takes: 0 to ``MOST``.

    Returns ``doc_id``, ``row_mark``, ``source``, ``size`` (words), ``source_size``, ``target`` (words for its source, see
    :func:`source_targets`), ``copies`` and ``taken`` (words). A null source is a source like any other. Documents without
    words get one copy, as they add nothing. Repeated rows count one by one. The same input gives the same mix.
    """
    sized = materialise(docs.select("doc_id", row_mark().alias("row_mark"), "source", word_count(F.col("text")).alias("size")))
    part = F.pmod(F.xxhash64("doc_id", "row_mark"), F.lit(PARTS)).alias("part")
    parts = materialise(sized.groupBy("source", "size", part).count())
    all_cells = parts.groupBy("source", "size").agg(F.sum("count").alias("documents"))
    targets = materialise(source_targets(all_cells.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size")), weights))
    cells = materialise(all_cells.filter("size > 0"))
    copies = materialise(_whole_copies(cells, balance(cells, targets)))
    # Of a cell's documents, the first few get a copy more than the others: first by part, then by id within a part.
    in_order = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("before", F.coalesce(F.sum("count").over(in_order), F.lit(0)))
    per_part = offsets.alias("o").join(copies.alias("c"), same(F.col("o.source"), F.col("c.source")) & (F.col("o.size") == F.col("c.size")), "left")
    per_part = per_part.join(targets.alias("t"), same(F.col("o.source"), F.col("t.source"))).select(
        F.col("o.source").alias("own"), F.col("o.size").alias("own_size"), F.col("part").alias("own_part"), "before", "documents", "copies", "source_size", "target"
    )
    per_part = materialise(per_part)
    nth = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("doc_id", "row_mark"))
    ranked = sized.withColumn("part", part).withColumn("nth", nth)
    joined = ranked.join(per_part, same(F.col("source"), F.col("own")) & (F.col("size") == F.col("own_size")) & (F.col("part") == F.col("own_part")))
    base, extra = F.floor(F.col("copies") / F.col("documents")), F.col("copies") % F.col("documents")
    number = F.coalesce(base + F.when(F.col("before") + F.col("nth") <= extra, 1).otherwise(0), F.lit(1)).cast("int")
    return joined.withColumn("copies", number).select(
        "doc_id", "row_mark", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
