"""Dimensions with every version of their rows, and facts joined to the version in force at their own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.changes import CUSTOMER_TABLE, PRODUCT_TABLE
from ledgerlake.operators.sequence import ordered_within_key

_IMAGES = {"customer_id": (CUSTOMER_TABLE, "customer"), "product_id": (PRODUCT_TABLE, "product")}


def dimension_versions(table: DataFrame, feed: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Every version of the rows of ``table``: ``key``, ``columns``, ``seq``, ``valid_from`` and ``valid_to``.

    The stored row precedes the feed and so has no ``seq`` and no ``valid_from``. A change is in force from its time until
    the earliest time of any later change; one that was replaced at once, or recorded late, has an empty interval. A
    delete ends a version and opens none. Changes without a key take it from their images.
    """
    name, entity = _IMAGES[key]
    before, after = f"{entity}_before", f"{entity}_after"
    stored = table.select(key, *columns, F.lit(-1).cast("long").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(True).alias("opens"))
    changes = feed.filter(F.col("table_name") == name).select(
        F.coalesce(key, f"{after}.{key}", f"{before}.{key}").alias(key),
        *(F.col(f"{after}.{c}").alias(c) for c in columns),
        "seq",
        F.col("changed_at").alias("valid_from"),
        F.col(after).isNotNull().alias("opens"),
    )
    events = stored.unionByName(changes.filter(F.col(key).isNotNull()))
    dated = ordered_within_key(events, [key], "seq", later_min=("valid_from", "valid_to"))
    return dated.filter("opens").select(key, *columns, F.when(F.col("seq") >= 0, F.col("seq")).alias("seq"), "valid_from", "valid_to")


def _month(moment: Column) -> Column:
    return F.year(moment) * 12 + F.month(moment)


def as_they_stood(facts: DataFrame, versions: DataFrame, key: str, moment: str, columns: dict[str, str]) -> DataFrame:
    """``facts`` with ``columns`` (new name to name in ``versions``) of the version of ``key`` in force at ``moment``.

    Without such a version the values are null. Each version is listed under every month it covers, so that a fact
    meets only the versions of its own month, and the facts of one key are spread over months.
    """
    span = facts.agg(F.min(moment), F.max(moment)).first()
    first, last = (m.year * 12 + m.month if m else 0 for m in span)
    start = F.greatest(F.coalesce(_month(F.col("valid_from")), F.lit(first)), F.lit(first))
    end = F.least(F.coalesce(_month(F.col("valid_to")), F.lit(last)), F.lit(last))
    lasting = F.col("valid_from").isNull() | F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))
    monthly = versions.filter(lasting & (start <= end)).select(
        F.col(key).alias("__key"),
        F.explode(F.sequence(start, end)).alias("__month"),
        F.col("valid_from").alias("__from"),
        F.col("valid_to").alias("__to"),
        *(F.col(old).alias(new) for new, old in columns.items()),
    )
    in_force = (F.col("__from").isNull() | (F.col("__from") <= F.col(moment))) & (F.col("__to").isNull() | (F.col(moment) < F.col("__to")))
    met = (F.col(key) == F.col("__key")) & (_month(F.col(moment)) == F.col("__month")) & in_force
    return facts.join(monthly, met, "left").drop("__key", "__month", "__from", "__to")
