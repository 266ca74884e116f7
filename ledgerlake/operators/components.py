"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.tables import new_run_dir, stored_step


def _low_first(links: DataFrame) -> DataFrame:
    """Each link once, as ``(high, low)``; links of a node to itself go."""
    return (
        links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )


def _large_star(links: DataFrame, folder: str) -> DataFrame:
    """Every node's larger neighbours are linked to the smallest of its neighbours and itself."""
    around = links.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("next"))
    )
    smallest = stored_step(around.groupBy("node").agg(F.least(F.min("next"), F.first("node")).alias("centre")), folder)
    return _low_first(around.join(smallest, "node").filter("next > node").select(F.col("next").alias("a"), F.col("centre").alias("b")))


def _small_star(links: DataFrame, folder: str) -> DataFrame:
    """Every node and its smaller neighbours are linked to the smallest of them."""
    smallest = stored_step(links.groupBy("high").agg(F.min("low").alias("centre")), folder)
    moved = links.join(smallest, "high").select(F.col("low").alias("a"), F.col("centre").alias("b"))
    return _low_first(moved.unionByName(smallest.select(F.col("high").alias("a"), F.col("centre").alias("b"))))


def _state(links: DataFrame) -> tuple:
    hashed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(hashed)).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that occurs in a link to another one.

    ``a`` and ``b`` name two columns of one orderable type. Links with a null end are ignored. Large-star and
    small-star steps alternate until nothing changes, which takes a number of rounds that grows with the logarithm of
    the number of nodes, whatever the shape of the graph. A step never gathers the neighbours of a node: it takes
    their minimum, written out first so that the join on a much-linked node can be split at run time.
    """
    folder = new_run_dir(links.sparkSession, "components")
    current = stored_step(_low_first(links.select(F.col(a).alias("a"), F.col(b).alias("b"))), folder)
    state = _state(current)
    while state[0]:
        starred = stored_step(_large_star(current, folder), folder)
        current = stored_step(_small_star(starred, folder), folder)
        before, state = state, _state(current)
        if state == before:
            break
    return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
