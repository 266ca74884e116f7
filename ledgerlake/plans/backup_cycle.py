"""A whole backup cycle that proves itself: full snapshot, differential, log backup and restore."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import parse_ts, ts_lit
from ledgerlake.operators.changes import CUSTOMER_TABLE, PRODUCT_TABLE
from ledgerlake.sources.change_log import ChangeLog, last_changes
from ledgerlake.sources.snapshots import compare_snapshots, differing_ranges, range_width, read_snapshot, write_snapshot
from ledgerlake.sources.tables import new_run_dir, read_clean, read_table, write_table

#: Table in the feed, stored table, prefix of its columns in the feed.
_BACKED_UP = [(CUSTOMER_TABLE, "customer_account", "customer"), (PRODUCT_TABLE, "product", "product")]


def record_changes(feed: DataFrame, table: str, entity: str) -> DataFrame:
    """``record_id``, ``seq`` and ``image`` (without the key; null for a delete) of the changes to one table.

    A change without a key belongs to the record in its after image, else in its before image; one without any is left out.
    """
    key = f"{entity}_id"
    fields = [name for name in feed.schema[f"{entity}_after"].dataType.fieldNames() if name != key]
    after = F.col(f"{entity}_after")
    image = F.when(after.isNotNull(), F.struct(*(after[name].alias(name) for name in fields)))
    record = F.coalesce(F.col(key), after[key], F.col(f"{entity}_before")[key])
    return feed.filter(F.col("table_name") == table).select(record.alias("record_id"), "seq", image.alias("image")).filter("record_id is not null")


def apply_last(rows: DataFrame, last: DataFrame) -> DataFrame:
    """``rows`` (``record_id`` and the fields of an image) after the last change of each record."""
    changed = last.select(F.col("record_id").alias("__id"), F.struct("image").alias("__last"))
    joined = rows.join(changed, F.col("record_id") == F.col("__id"), "full_outer").filter("__last is null or __last.image is not null")
    fields = [F.when(F.col("__last").isNotNull(), F.col(f"__last.image.{name}")).otherwise(F.col(name)).alias(name) for name in rows.columns if name != "record_id"]
    return joined.select(F.coalesce("record_id", "__id").alias("record_id"), *fields)


def backup_cycle(
    spark: SparkSession, data_dir: str, full_before: str = "2024-07-01 00:00", differential_before: str = "2025-01-01 00:00", out_dir: str | None = None
) -> DataFrame:
    """Back up customers and products, restore them, and return the differential: what changed between the two moments.

    Each moment stands for the last change made before it. Under the run folder lie, for each table, the ``full`` snapshot,
    the ``differential`` and the ``change_log`` after it, and the ``restored`` table made from these three alone. It is held
    against the stored table with every change applied; the job fails if they differ. Backups hold the columns that
    changes carry.
    """
    run = new_run_dir(spark, "backup_cycle", out_dir)
    feed = read_clean(spark, data_dir, "change_feed")
    moments = (F.max(F.when(F.col("changed_at") < ts_lit(parse_ts(moment)), F.col("seq"))) for moment in (full_before, differential_before))
    full, differential, newest = (-(2**63) if seq is None else seq for seq in read_table(spark, data_dir, "change_feed").agg(*moments, F.max("seq")).first())
    found = [_cycle(spark, read_table(spark, data_dir, stored), record_changes(feed, table, entity), entity, f"{run}/{stored}", (full, differential, newest)).select(F.lit(table).alias("table_name"), "record_id", "change_type", "changed_columns") for table, stored, entity in _BACKED_UP]
    return reduce(DataFrame.unionByName, found)


def _cycle(spark: SparkSession, stored: DataFrame, changes: DataFrame, entity: str, folder: str, moments: tuple[int, int, int]) -> DataFrame:
    full, differential, newest = moments
    fields = changes.schema["image"].dataType.fieldNames()
    base = stored.select(F.col(f"{entity}_id").alias("record_id"), *fields)
    log = ChangeLog(spark, f"{folder}/log")
    for upto in sorted({full, differential, newest}):
        log.add(changes, upto)

    def state(upto: int) -> DataFrame:
        return apply_last(base, log.changes_until(upto, changes))

    width = range_width(base, "record_id")
    write_snapshot(state(full), f"{folder}/full", "record_id", width)
    write_snapshot(state(differential), f"{folder}/later", "record_id", width)
    write_table(compare_snapshots(spark, f"{folder}/full", f"{folder}/later", "record_id"), f"{folder}/differential")
    write_table(changes.filter(F.col("seq") > differential), f"{folder}/change_log")

    changed = spark.read.parquet(f"{folder}/differential")
    image = F.when(F.col("change_type") != "deleted", F.struct(*fields))
    as_of_differential = apply_last(read_snapshot(spark, f"{folder}/full"), changed.select("record_id", image.alias("image")))
    restored = apply_last(as_of_differential, last_changes(spark.read.parquet(f"{folder}/change_log")))
    write_snapshot(restored, f"{folder}/restored", "record_id", width)
    write_snapshot(state(newest), f"{folder}/current", "record_id", width)
    if wrong := differing_ranges(spark, f"{folder}/restored", f"{folder}/current"):
        raise RuntimeError(f"{folder}/restored differs from the current table in {len(wrong)} ranges of keys")
    return changed


def _state_sql(table: str, stored: str, entity: str, fields: list[str]) -> str:
    key = f"{entity}_id"
    image = ", ".join(f"{name} := {name}" for name in fields)
    past = ", ".join(f"{name} := {entity}_after.{name}" for name in fields)
    differ = ", ".join(f"CASE WHEN a.s.{name} IS DISTINCT FROM b.s.{name} THEN '{name}' END" for name in fields)

    def at(limit: str) -> str:
        return f"""
SELECT coalesce(l.k, t.{key}) AS k, CASE WHEN l.k IS NULL THEN struct_pack({image}) ELSE l.last.s END AS s
FROM {stored} t FULL JOIN (
    SELECT coalesce({key}, {entity}_after.{key}, {entity}_before.{key}) AS k,
           arg_max(struct_pack(s := CASE WHEN {entity}_after IS NOT NULL THEN struct_pack({past}) END), seq) AS last
    FROM change_feed
    WHERE table_name = '{table}' AND seq <= (SELECT max(seq) FROM change_feed WHERE changed_at < TIMESTAMP '{limit}')
    GROUP BY 1 HAVING k IS NOT NULL) l ON l.k = t.{key}
WHERE l.k IS NULL OR l.last.s IS NOT NULL"""

    return f"""
SELECT '{table}' AS table_name, coalesce(a.k, b.k) AS record_id,
       CASE WHEN a.k IS NULL THEN 'inserted' WHEN b.k IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
       CASE WHEN a.k IS NULL OR b.k IS NULL THEN [] ELSE list_filter([{differ}], lambda x: x IS NOT NULL) END AS changed_columns
FROM ({at("2024-07-01")}) a FULL JOIN ({at("2025-01-01")}) b ON a.k = b.k
WHERE a.k IS NULL OR b.k IS NULL OR a.s IS DISTINCT FROM b.s"""


BACKUP_CYCLE_SQL = (
    _state_sql(CUSTOMER_TABLE, "customer_account", "customer", ["person_id", "store_id", "territory_id", "account_number", "modified_date"])
    + "\nUNION ALL\n"
    + _state_sql(PRODUCT_TABLE, "product", "product", ["name", "list_price", "standard_cost", "product_subcategory_id", "modified_date"])
)

ORACLE_SQL = {"backup_cycle": BACKUP_CYCLE_SQL}
