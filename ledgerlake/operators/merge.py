"""Applying change feeds to tables, restores, version history, snapshots and differentials.

Merging a feed into a table takes, per key, the change with the highest ``seq`` (``max_by`` with partial
aggregation, so a key with very many changes is reduced map-side before the shuffle) and full-outer-joins that
to the starting table. Applying the same feed twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import row_fingerprint
from ledgerlake.operators.changes import CUSTOMER_TABLE, PRODUCT_TABLE, action_type
from ledgerlake.operators.sequence import ordered_within_key

CUSTOMER_COLUMNS = ["customer_id", "person_id", "store_id", "territory_id", "account_number", "rowguid", "modified_date"]
CUSTOMER_IMAGE_COLUMNS = ["customer_id", "person_id", "store_id", "territory_id", "account_number", "modified_date"]
PRODUCT_IMAGE_COLUMNS = ["product_id", "name", "list_price", "standard_cost", "product_subcategory_id", "modified_date"]

_SPECS = {
    "customer": (CUSTOMER_TABLE, "customer_id", "customer_after", CUSTOMER_IMAGE_COLUMNS),
    "product": (PRODUCT_TABLE, "product_id", "product_after", PRODUCT_IMAGE_COLUMNS),
}


def latest_changes(feed: DataFrame, entity: str) -> DataFrame:
    """Per key, the change with the highest seq: ``key, __deleted, __after``. Changes without a key are skipped:
    they name no row to change."""
    table, key, after, _ = _SPECS[entity]
    rows = feed.filter((F.col("table_name") == table) & F.col(key).isNotNull())
    return rows.groupBy(key).agg(
        F.max_by(F.struct(F.col(after).alias("img"), (action_type() == "DELETE").alias("deleted")), F.col("seq")).alias(
            "__last"
        )
    ).select(key, F.col("__last.deleted").alias("__deleted"), F.col("__last.img").alias("__after"))


def apply_changes(table: DataFrame, feed: DataFrame, entity: str) -> DataFrame:
    """Merge inserts, updates and deletes into ``table``; the highest seq per key decides.

    Image columns come from the after image; other columns are kept from the starting row (NULL for a key the
    table lacks). A delete removes the key; a key deleted and inserted again is present.
    """
    _, key, _, image_cols = _SPECS[entity]
    latest = latest_changes(feed, entity).withColumnRenamed(key, "__key")
    merged = table.join(latest, table[key] == latest["__key"], "full_outer")
    changed = F.col("__key").isNotNull()
    keep = (~changed) | (~F.col("__deleted"))
    cols: list[Column] = []
    for c in table.columns:
        if c == key:
            cols.append(F.coalesce(F.col("__key"), F.col(key)).alias(key))
        elif c in image_cols:
            cols.append(F.when(changed, F.col(f"__after.{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return merged.filter(keep).select(*cols)


def customer_versions(accounts: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of every customer with its validity interval.

    A stored account is version 1 from its ``modified_date``. Each insert or update opens the next version at its
    ``changed_at`` and closes the open one; a delete closes the open one. Version numbers and the closing times come
    from the skew-safe ordering helper, so one customer with a huge history never sits in a single task.
    """
    base = accounts.select(
        "customer_id",
        F.lit(-1).cast("long").alias("seq"),
        F.lit(True).alias("opens"),
        "person_id",
        "store_id",
        "territory_id",
        "account_number",
        F.col("modified_date").alias("at"),
    )
    changes = feed.filter((F.col("table_name") == CUSTOMER_TABLE) & F.col("customer_id").isNotNull()).withColumn(
        "__action", action_type()
    )
    events = changes.select(
        "customer_id",
        "seq",
        (F.col("__action") != "DELETE").alias("opens"),
        F.col("customer_after.person_id").alias("person_id"),
        F.col("customer_after.store_id").alias("store_id"),
        F.col("customer_after.territory_id").alias("territory_id"),
        F.col("customer_after.account_number").alias("account_number"),
        F.col("changed_at").alias("at"),
    )
    # The stored row precedes every change of its key; seq -1 sorts it first.
    # One ordered pass: the next event closes a version, and the running count of opening events numbers it.
    linked = ordered_within_key(
        base.unionByName(events), ["customer_id"], "seq", next_cols=["at"], running_count=("opens", "version")
    )
    return linked.filter("opens").select(
        "customer_id",
        F.col("version").cast("int"),
        "person_id",
        "store_id",
        "territory_id",
        "account_number",
        F.col("at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        F.col("next_at").isNull().alias("is_current"),
    )


def table_checksum(df: DataFrame) -> DataFrame:
    """Row count and an order-insensitive fingerprint of the multiset of rows: the sum of row hashes, kept exact
    in a wide decimal, plus the count."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(row_fingerprint(df).cast("decimal(38,0)")).alias("__sum"),
    ).select(
        "row_count",
        F.concat(F.coalesce(F.col("__sum"), F.lit(0)).cast("string"), F.lit(":"), F.col("row_count").cast("string")).alias(
            "checksum"
        ),
    )


def differential(snapshot: DataFrame, current: DataFrame, key: str, compared: list[str]) -> DataFrame:
    """Keys inserted, deleted or updated between a snapshot and the current table, NULLs equal to NULLs.

    The output carries the current values (NULL for deleted keys).
    """
    snap = snapshot.select(*[F.col(c).alias(f"__s_{c}") for c in [key] + compared])
    joined = current.select(key, *compared).join(snap, F.col(key) == F.col(f"__s_{key}"), "full_outer")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"__s_{c}"))
    change = (
        F.when(F.col(f"__s_{key}").isNull(), F.lit("inserted"))
        .when(F.col(key).isNull(), F.lit("deleted"))
        .when(~same, F.lit("updated"))
    )
    return (
        joined.withColumn("change_type", change)
        .filter(F.col("change_type").isNotNull())
        .select(
            F.coalesce(F.col(key), F.col(f"__s_{key}")).alias(key),
            "change_type",
            *[F.col(c) for c in compared if c != key],
        )
    )
