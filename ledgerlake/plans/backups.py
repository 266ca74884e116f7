"""Snapshot, differential, log backup, restore and merge jobs over the customer and product tables.

A full snapshot copies tables and records the change sequence number it covers. A differential holds the keys
changed since that snapshot. A log backup holds the change-feed rows of a sequence range. Restores rebuild a table
from a snapshot and changes, last change per key winning, and write it under a new name; inputs are never
overwritten.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import parse_ts, ts_lit
from ledgerlake.operators import merge
from ledgerlake.operators.changes import CUSTOMER_TABLE, PRODUCT_TABLE, named_customers
from ledgerlake.operators.undo import replay_products
from ledgerlake.sources.schemas import CHANGE_FEED, CUSTOMER_ACCOUNT, PRODUCT, TABLES
from ledgerlake.sources.tables import (
    new_run_dir,
    read_clean,
    read_path,
    read_table,
    write_marker,
    write_table,
)

SNAPSHOT_TABLES = ["order_header", "order_detail", "customer_account", "person", "product"]
DIFF_COLUMNS = ["person_id", "store_id", "territory_id", "account_number", "modified_date"]


def full_snapshot(
    spark: SparkSession, data_dir: str, tables: list[str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Copy each table as stored (repeats included) and report its row count and a multiset checksum computed
    from the written copy. The snapshot's change sequence number (the feed's highest seq) goes to a manifest."""
    run = new_run_dir(spark, "full_snapshot", out_dir)
    names = tables or SNAPSHOT_TABLES
    seq = read_table(spark, data_dir, "change_feed").agg(F.max("seq")).first()[0]
    return snapshot_tables(spark, {name: read_table(spark, data_dir, name) for name in names}, run, seq)


def snapshot_tables(spark: SparkSession, sources: dict[str, DataFrame], run: str, change_seq: int | None) -> DataFrame:
    """Copy each table into ``run`` and return row counts and checksums of the copies.

    The manifest records the tables and the change sequence number the snapshot covers.
    """
    parts = []
    for name, table in sources.items():
        write_table(table, f"{run}/{name}")
        copy = read_path(spark, f"{run}/{name}", TABLES[name])
        parts.append(merge.table_checksum(copy).select(F.lit(name).alias("table_name"), "row_count", "checksum"))
    write_marker(spark, f"{run}/_manifest.json", json.dumps({"tables": sorted(sources), "change_seq": change_seq}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _customer_changes(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Customer changes, filtered in the scan before repeated deliveries are removed."""
    own = F.col("table_name") == CUSTOMER_TABLE
    return read_clean(spark, data_dir, "change_feed", own if where is None else own & where)


def _current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after every change, also those that name their customer only in their images."""
    changes = named_customers(_customer_changes(spark, data_dir))
    return merge.apply_changes(read_table(spark, data_dir, "customer_account"), changes, "customer")


def apply_customer_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every customer change into ``customer_account`` and write the result as a new table version."""
    merged = _current_customers(spark, data_dir)
    run = new_run_dir(spark, "apply_customer_changes", out_dir)
    write_table(merged, f"{run}/customer_account")
    return read_path(spark, f"{run}/customer_account", CUSTOMER_ACCOUNT)


def apply_product_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    feed = read_clean(spark, data_dir, "change_feed", F.col("table_name") == PRODUCT_TABLE)
    merged = merge.apply_changes(read_table(spark, data_dir, "product"), feed, "product")
    run = new_run_dir(spark, "apply_product_changes", out_dir)
    write_table(merged, f"{run}/product")
    return read_path(spark, f"{run}/product", PRODUCT)


def differential_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer keys inserted, updated or deleted between the stored table (the full snapshot) and the table with
    every change applied."""
    snapshot = read_table(spark, data_dir, "customer_account")
    diff = merge.differential(snapshot, _current_customers(spark, data_dir), "customer_id", DIFF_COLUMNS)
    run = new_run_dir(spark, "differential_snapshot", out_dir)
    write_table(diff, f"{run}/customer_account_diff")
    return spark.read.parquet(f"{run}/customer_account_diff")


def change_log_backup(
    spark: SparkSession, data_dir: str, from_seq: int = 100, to_seq: int = 2000, out_dir: str | None = None
) -> DataFrame:
    """Change-feed rows with ``from_seq < seq <= to_seq``, each seq once, written as a log backup."""
    rows = read_clean(spark, data_dir, "change_feed", (F.col("seq") > from_seq) & (F.col("seq") <= to_seq))
    run = new_run_dir(spark, "change_log_backup", out_dir)
    write_table(rows, f"{run}/change_log")
    return read_path(spark, f"{run}/change_log", CHANGE_FEED)


def restore_customers(
    spark: SparkSession,
    snapshot: DataFrame,
    differential: DataFrame | None,
    log: DataFrame,
    target: str,
) -> DataFrame:
    """Restore full snapshot, then differential, then log, into ``target`` (which must not exist yet).

    The differential replaces or removes whole rows by key; the log is then merged by seq.
    """
    base = snapshot
    if differential is not None:
        kept = base.join(differential.select("customer_id"), "customer_id", "left_anti")
        revived = (
            differential.filter(F.col("change_type") != "deleted")
            .join(snapshot.select("customer_id", "rowguid"), "customer_id", "left")
            .select(*CUSTOMER_ACCOUNT.fieldNames())
        )
        base = kept.unionByName(revived)
    restored = merge.apply_changes(base, log, "customer")
    # Changes carry no rowguid: every present key keeps the snapshot's, also after a delete and a new insert.
    guids = snapshot.select("customer_id", F.col("rowguid").alias("__guid"))
    restored = restored.join(guids, "customer_id", "left").select(
        *[F.col("__guid").alias(c) if c == "rowguid" else F.col(c) for c in CUSTOMER_ACCOUNT.fieldNames()]
    )
    write_table(restored, target)
    return read_path(spark, target, CUSTOMER_ACCOUNT)


def restore_from_backups(
    spark: SparkSession, data_dir: str, diff_seq: int = 100, to_seq: int = 2000, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer table under a new name along the backup chain: the stored table as the full snapshot,
    then a differential holding the keys changed by changes up to ``diff_seq``, then the log backup of changes in
    ``(diff_seq, to_seq]``. The backups are written to the run folder first; the live table is only read."""
    run = new_run_dir(spark, "restore_from_backups", out_dir)
    snapshot = read_table(spark, data_dir, "customer_account")
    early = _customer_changes(spark, data_dir, F.col("seq") <= diff_seq)
    later = _customer_changes(spark, data_dir, (F.col("seq") > diff_seq) & (F.col("seq") <= to_seq))
    as_of_diff = merge.apply_changes(snapshot, early, "customer")
    write_table(merge.differential(snapshot, as_of_diff, "customer_id", DIFF_COLUMNS), f"{run}/differential")
    write_table(later, f"{run}/change_log")
    return restore_customers(
        spark,
        snapshot,
        spark.read.parquet(f"{run}/differential"),
        read_path(spark, f"{run}/change_log", CHANGE_FEED),
        f"{run}/customer_account_restored",
    )


def point_in_time_restore(
    spark: SparkSession, data_dir: str, moment: str = "2025-01-01 00:00", out_dir: str | None = None
) -> DataFrame:
    """The customer table as of ``moment``: changes with ``changed_at <= moment`` applied in seq order."""
    run = new_run_dir(spark, "point_in_time_restore", out_dir)
    log = _customer_changes(spark, data_dir, F.col("changed_at") <= ts_lit(parse_ts(moment)))
    return restore_customers(spark, read_table(spark, data_dir, "customer_account"), None, log, f"{run}/customer_account_at")


def undo_actor_changes(
    spark: SparkSession, data_dir: str, actor: str = "pricing_team", since: str = "2025-01-01 00:00", out_dir: str | None = None
) -> DataFrame:
    """The product table as if ``actor`` had changed nothing since a moment, written as a new table version."""
    undone = (F.col("actor") == actor) & (F.col("changed_at") >= ts_lit(parse_ts(since)))
    feed = read_clean(spark, data_dir, "change_feed", F.col("table_name") == PRODUCT_TABLE)
    run = new_run_dir(spark, "undo_actor_changes", out_dir)
    write_table(replay_products(read_table(spark, data_dir, "product"), feed, undone), f"{run}/product")
    return read_path(spark, f"{run}/product", PRODUCT).select(*merge.PRODUCT_IMAGE_COLUMNS)


def customer_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.customer_versions(read_table(spark, data_dir, "customer_account"), _customer_changes(spark, data_dir))


# DuckDB statements of the same results, used by the tests. ``_LAST`` is the last change per customer key among
# the rows selected by ``{where}``; ``{key}`` says which customer a change belongs to.
_CUSTOMER_LAST = """
f AS (SELECT * FROM change_feed QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
l AS (SELECT {key} AS k,
             arg_max(struct_pack(img := customer_after, del := customer_after IS NULL), seq) AS last
      FROM f WHERE table_name = 'Sales.Customer' AND {key} IS NOT NULL AND {where} GROUP BY 1)
"""
_ANY_KEY = "coalesce(customer_id, customer_after.customer_id, customer_before.customer_id)"

_CUSTOMER_MERGE = """
SELECT coalesce(l.k, c.customer_id) AS customer_id,
       CASE WHEN l.k IS NULL THEN c.person_id ELSE l.last.img.person_id END AS person_id,
       CASE WHEN l.k IS NULL THEN c.store_id ELSE l.last.img.store_id END AS store_id,
       CASE WHEN l.k IS NULL THEN c.territory_id ELSE l.last.img.territory_id END AS territory_id,
       CASE WHEN l.k IS NULL THEN c.account_number ELSE l.last.img.account_number END AS account_number,
       c.rowguid,
       CASE WHEN l.k IS NULL THEN c.modified_date ELSE l.last.img.modified_date END AS modified_date
FROM customer_account c FULL OUTER JOIN l ON l.k = c.customer_id
WHERE l.k IS NULL OR NOT l.last.del
"""

APPLY_CUSTOMER_CHANGES_SQL = "WITH " + _CUSTOMER_LAST.format(key=_ANY_KEY, where="true") + _CUSTOMER_MERGE
RESTORE_FROM_BACKUPS_SQL = "WITH " + _CUSTOMER_LAST.format(key="customer_id", where="seq <= 2000") + _CUSTOMER_MERGE
POINT_IN_TIME_RESTORE_SQL = (
    "WITH " + _CUSTOMER_LAST.format(key="customer_id", where="changed_at <= TIMESTAMP '2025-01-01 00:00:00'") + _CUSTOMER_MERGE
)

APPLY_PRODUCT_CHANGES_SQL = """
WITH f AS (SELECT * FROM change_feed QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
     l AS (SELECT product_id AS k,
                  arg_max(struct_pack(img := product_after, del := product_after IS NULL), seq) AS last
           FROM f WHERE table_name = 'Production.Product' AND product_id IS NOT NULL GROUP BY 1)
SELECT coalesce(l.k, p.product_id) AS product_id,
       CASE WHEN l.k IS NULL THEN p.name ELSE l.last.img.name END AS name,
       p.product_number, p.color, p.size, p.weight,
       CASE WHEN l.k IS NULL THEN p.standard_cost ELSE l.last.img.standard_cost END AS standard_cost,
       CASE WHEN l.k IS NULL THEN p.list_price ELSE l.last.img.list_price END AS list_price,
       CASE WHEN l.k IS NULL THEN p.product_subcategory_id ELSE l.last.img.product_subcategory_id END
           AS product_subcategory_id,
       p.subcategory_name, p.category_name, p.sell_start_date, p.sell_end_date,
       CASE WHEN l.k IS NULL THEN p.modified_date ELSE l.last.img.modified_date END AS modified_date
FROM product p FULL OUTER JOIN l ON l.k = p.product_id
WHERE l.k IS NULL OR NOT l.last.del
"""

DIFFERENTIAL_SNAPSHOT_SQL = f"""
WITH cur AS ({APPLY_CUSTOMER_CHANGES_SQL})
SELECT coalesce(n.customer_id, o.customer_id) AS customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'inserted' WHEN n.customer_id IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_type,
       n.person_id, n.store_id, n.territory_id, n.account_number, n.modified_date
FROM cur n FULL OUTER JOIN customer_account o ON o.customer_id = n.customer_id
WHERE o.customer_id IS NULL OR n.customer_id IS NULL
   OR n.person_id IS DISTINCT FROM o.person_id OR n.store_id IS DISTINCT FROM o.store_id
   OR n.territory_id IS DISTINCT FROM o.territory_id OR n.account_number IS DISTINCT FROM o.account_number
   OR n.modified_date IS DISTINCT FROM o.modified_date
"""

CHANGE_LOG_BACKUP_SQL = """
SELECT * FROM change_feed WHERE seq > 100 AND seq <= 2000
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
"""

CUSTOMER_HISTORY_VERSIONS_SQL = """
WITH f AS (SELECT * FROM change_feed QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
     ev AS (SELECT customer_id, -1 AS seq, true AS opens, person_id, store_id, territory_id, account_number,
                   modified_date AS moment FROM customer_account
            UNION ALL
            SELECT customer_id, seq, customer_after IS NOT NULL, customer_after.person_id, customer_after.store_id,
                   customer_after.territory_id, customer_after.account_number, changed_at
            FROM f WHERE table_name = 'Sales.Customer' AND customer_id IS NOT NULL),
     n AS (SELECT *, lead(moment) OVER (PARTITION BY customer_id ORDER BY seq) AS nxt FROM ev),
     o AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS v FROM n WHERE opens)
SELECT customer_id, CAST(v AS INTEGER) AS version, person_id, store_id, territory_id, account_number,
       moment AS valid_from, nxt AS valid_to, nxt IS NULL AS is_current
FROM o
"""


def _undo_value(name: str) -> str:
    """The last assignment to a column after the product's last insert, else that insert's value, else the stored one."""
    return f"""CASE WHEN EXISTS (FROM u WHERE u.k = i.k AND u.seq > i.seq AND list_contains(set_columns, '{name}'))
            THEN (SELECT arg_max(struct_pack(v := product_after.{name}), seq) FROM u
                  WHERE u.k = i.k AND u.seq > i.seq AND list_contains(set_columns, '{name}')).v
            ELSE i.s.{name} END AS {name}"""


UNDO_ACTOR_CHANGES_SQL = f"""
WITH f AS (SELECT DISTINCT ON (seq) *, coalesce(product_id, product_after.product_id, product_before.product_id) AS k
           FROM change_feed WHERE table_name = 'Production.Product'
             AND NOT (actor = 'pricing_team' AND changed_at >= TIMESTAMP '2025-01-01')),
u AS (SELECT * FROM f WHERE product_before IS NOT NULL AND product_after IS NOT NULL),
w AS (SELECT k, seq, product_after AS s FROM f WHERE k IS NOT NULL AND (product_before IS NULL OR product_after IS NULL)
      UNION ALL
      SELECT product_id, -1, struct_pack(product_id, name, list_price, standard_cost, product_subcategory_id, modified_date)
      FROM product),
i AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1)
SELECT i.k AS product_id, {", ".join(_undo_value(c) for c in merge.PRODUCT_IMAGE_COLUMNS[1:])}
FROM i WHERE i.s IS NOT NULL
"""

ORACLE_SQL = {
    "undo_actor_changes": UNDO_ACTOR_CHANGES_SQL,
    "apply_customer_changes": APPLY_CUSTOMER_CHANGES_SQL,
    "restore_from_backups": RESTORE_FROM_BACKUPS_SQL,
    "point_in_time_restore": POINT_IN_TIME_RESTORE_SQL,
    "apply_product_changes": APPLY_PRODUCT_CHANGES_SQL,
    "differential_snapshot": DIFFERENTIAL_SNAPSHOT_SQL,
    "change_log_backup": CHANGE_LOG_BACKUP_SQL,
    "customer_history_versions": CUSTOMER_HISTORY_VERSIONS_SQL,
}
