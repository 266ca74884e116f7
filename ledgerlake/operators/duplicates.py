"""Merging customer accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import TOTAL


def surviving_accounts(accounts: DataFrame, groups: DataFrame) -> DataFrame:
    """``customer_id`` and ``surviving_customer_id`` of every account that goes into another one.

    Accounts of persons, not of stores, belong together when they name the same person or persons of one group
    (``business_entity_id``, ``group_id``, the smallest id of the group). The smallest ``customer_id`` stays.
    """
    own = accounts.filter("person_id is not null and store_id is null").select("customer_id", "person_id")
    member = groups.select(F.col("business_entity_id").alias("person_id"), "group_id")
    placed = own.join(member, "person_id", "left").select("customer_id", F.coalesce("group_id", "person_id").alias("holder"))
    first = placed.groupBy("holder").agg(F.min("customer_id").alias("surviving_customer_id"), F.count("*").alias("size")).filter("size > 1")
    return placed.join(first, "holder").filter("customer_id <> surviving_customer_id").select("customer_id", "surviving_customer_id")


def move_orders(orders: DataFrame, merged: DataFrame) -> DataFrame:
    """``orders`` with the surviving customer in ``customer_id``, and the former one in ``merged_customer_id`` where it moved."""
    old = merged.select(F.col("customer_id").alias("merged_customer_id"), "surviving_customer_id")
    moved = orders.join(old, F.col("customer_id") == F.col("merged_customer_id"), "left")
    return moved.withColumn("customer_id", F.coalesce("surviving_customer_id", "customer_id")).drop("surviving_customer_id")


def moved_totals(merged: DataFrame, orders: DataFrame) -> DataFrame:
    """``merged`` with the number and the amount of the orders that each account gave away."""
    given = (
        orders.filter("merged_customer_id is not null")
        .groupBy(F.col("merged_customer_id").alias("customer_id"))
        .agg(F.count("*").alias("orders_moved"), F.sum("total_due").cast(TOTAL).alias("amount_moved"))
    )
    return merged.join(given, "customer_id", "left").select(
        "customer_id",
        "surviving_customer_id",
        F.coalesce("orders_moved", F.lit(0)).cast("long").alias("orders_moved"),
        F.coalesce("amount_moved", F.lit(0)).cast(TOTAL).alias("amount_moved"),
    )
