"""Upkeep jobs: integrity, reconciliation, covering copies, space and fragmentation, compaction and the weekly run."""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import parse_ts
from ledgerlake.operators import reports, upkeep
from ledgerlake.plans.backups import snapshot_tables
from ledgerlake.plans.reports import ORDERS_IN_RANGE_SQL
from ledgerlake.sources.buckets import buckets_for, write_bucketed
from ledgerlake.sources.schemas import ORDER_DETAIL, TABLES
from ledgerlake.sources.tables import (
    new_run_dir,
    path_exists,
    read_clean,
    read_path,
    read_table,
    table_path,
    write_marker,
    write_table,
)

# Keys that order each stored table for fragmentation and compaction.
TABLE_KEYS = {
    "order_header": ["sales_order_id"],
    "order_detail": ["sales_order_detail_id"],
    "product": ["product_id"],
    "customer_account": ["customer_id"],
    "person": ["business_entity_id"],
}


def _integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.integrity_check(
        read_table(spark, data_dir, "order_header"),
        read_table(spark, data_dir, "order_detail"),
        read_table(spark, data_dir, "customer_account"),
        read_table(spark, data_dir, "person"),
        read_table(spark, data_dir, "product"),
        read_table(spark, data_dir, "sales_person"),
    )


def integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys, orphan references and ownerless accounts, one row per rule."""
    return _integrity(spark, data_dir)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.orphan_orders(read_clean(spark, data_dir, "order_header"), read_table(spark, data_dir, "customer_account"))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.order_total_reconciliation(
        read_clean(spark, data_dir, "order_header"), read_table(spark, data_dir, "order_detail")
    )


def covering_copy(spark: SparkSession, data_dir: str, copies_dir: str, name: str) -> str:
    """The path of one covering copy under ``copies_dir``, which is written if absent.

    A copy whose writing was interrupted is left as it is, and a whole one is written beside it.
    """
    keys, include = upkeep.COVERING_COPIES[name]
    bucketed = name in upkeep.BUCKETED_COPIES
    path, whole = f"{copies_dir}/{name}", "_buckets.json" if bucketed else "_SUCCESS"
    while path_exists(spark, path) and not path_exists(spark, f"{path}/{whole}"):
        path += "-again"
    if path_exists(spark, path):
        return path
    if name == "products_by_name_price":
        rows = read_table(spark, data_dir, "product")
    else:
        rows = read_clean(spark, data_dir, "order_header").withColumn("order_day", F.to_date("order_date"))
    if name in ("orders_by_rep_date", "orders_without_rep"):
        rows = rows.filter(F.col("sales_person_id").isNotNull() == F.lit(bucketed))
    if bucketed:
        buckets = buckets_for(spark, table_path(data_dir, "order_header"))
        write_bucketed(rows.select(*keys, *include), path, keys[0], keys[1:], buckets)
    else:
        write_table(upkeep.covering_copy(rows, keys, include), path)
    return path


def build_covering_copies(spark: SparkSession, data_dir: str, copies_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the covering copies, each only if absent, and return the orders-by-date copy.

    Copies for ranges (orders by date, products by name and price) are sorted across their files. The orders-by-date copy
    carries ``order_day`` (the date of ``order_date``) first in its sort key, so a date range filter on it skips files and
    row groups outside the range. Copies for reports by sales rep and by customer are kept in buckets; orders without a
    rep, which would all share one, have a copy of their own.
    """
    base = copies_dir or new_run_dir(spark, "covering_copies", out_dir)
    paths = {name: covering_copy(spark, data_dir, base, name) for name in upkeep.COVERING_COPIES}
    return _orders_by_date(spark, paths["orders_by_date"])


def _orders_by_date(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("sales_order_id", "order_day", "order_date", "customer_id", "total_due")


def orders_in_range_from_copy(
    spark: SparkSession,
    data_dir: str,
    lower: str = "2024-01-01 00:00",
    upper: str = "2025-01-01 00:00",
    copies_dir: str | None = None,
) -> DataFrame:
    """Orders placed in a range with their buyer, read from the copy sorted by date, which is written if absent.

    The range on ``order_day`` lets the scan skip the copy's files outside it.
    """
    lo, hi = parse_ts(lower), parse_ts(upper)
    base = copies_dir or new_run_dir(spark, "covering_copies")
    copy = _orders_by_date(spark, covering_copy(spark, data_dir, base, "orders_by_date"))
    days = (F.col("order_day") >= F.lit(lo.date())) & (F.col("order_day") <= F.lit(hi.date()))
    accounts, people = read_table(spark, data_dir, "customer_account"), read_table(spark, data_dir, "person")
    return reports.orders_in_range(copy.filter(days), accounts, people, lo, hi)


def table_size_report(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    names = tables or ["order_header", "order_detail", "customer_account", "person", "product"]
    return upkeep.table_size_report({name: read_table(spark, data_dir, name) for name in names})


def fragmentation_report(
    spark: SparkSession, data_dir: str, tables: list[str] | None = None, least_bytes: int = upkeep.LEAST_BYTES
) -> DataFrame:
    names = tables or ["order_header", "order_detail", "product"]
    return upkeep.fragmentation_report(
        {name: (read_table(spark, data_dir, name), TABLE_KEYS[name][0]) for name in names}, least_bytes
    )


def compact_table(
    spark: SparkSession, source: str, name: str, target: str, files: int | None = None
) -> tuple[DataFrame, dict]:
    """Compact one stored table at ``source`` into ``target`` by the maintenance rule: at or above 30% fragmentation
    rewrite every file; above 10% rewrite the smallest key span holding every overlapping file and leave the other
    files in place, listed in ``_kept_files.json`` beside the new ones; up to 10% leave the table alone.

    Rewritten rows are range-partitioned on the key into as many files as they came from (or ``files``), so output
    files keep their size and do not overlap. Returns the table to use afterwards (the new copy, or the source when
    left alone) and the step's figures.
    """
    schema = TABLES[name]
    key = TABLE_KEYS[name]
    df = read_path(spark, source, schema)
    stats = upkeep.file_stats(df, key[0]).cache()
    frag = upkeep.fragmentation(stats).first()
    pct = float(frag["fragmentation_pct"] or 0.0)
    action = upkeep.advice(pct) if pct > 10 else "none"
    figures = {"table": name, "fragmentation_pct": pct, "action": action}
    if action == "none":
        stats.unpersist()
        return df, figures
    kept: list[str] = []
    if action == "rebuild":
        write_table(upkeep.compacted(df, key, files or int(frag["file_count"])), target)
    else:
        span = upkeep.overlap_span(stats)
        inside = (F.col("max_key") >= F.lit(span["lo"])) & (F.col("min_key") <= F.lit(span["hi"]))
        rewrite = stats.filter(inside).select(F.col("file_path").alias("__file"))
        rows = df.withColumn("__file", F.col("_metadata.file_path")).join(rewrite, "__file", "left_semi").drop("__file")
        write_table(upkeep.compacted(rows, key, files or rewrite.count()), target)
        # Files wholly outside the span cannot overlap the rewritten rows; they stay where they are.
        kept = [r.file_path for r in stats.filter(~inside).select("file_path").collect()]
        write_marker(spark, f"{target}/_kept_files.json", json.dumps(kept))
        figures |= {"rewritten_files": rewrite.count(), "kept_files": len(kept)}
    stats.unpersist()
    return spark.read.schema(schema).parquet(target, *map(unquote, kept)), figures


def compact_tables(
    spark: SparkSession, data_dir: str, table: str = "order_detail", out_dir: str | None = None
) -> DataFrame:
    """Rewrite a fragmented table into key-sorted files; rows are unchanged as a multiset."""
    run = new_run_dir(spark, "compact_tables", out_dir)
    out, figures = compact_table(spark, table_path(data_dir, table), table, f"{run}/{table}")
    write_marker(spark, f"{run}/_figures.json", json.dumps(figures))
    return out.select(*ORDER_DETAIL.fieldNames()) if table == "order_detail" else out


def weekly_maintenance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check integrity, report fragmentation, compact tables above 10%, then take a full snapshot of the tables as
    they stand after compaction. A failed check or step is logged and the run continues. Returns the integrity
    findings."""
    run = new_run_dir(spark, "weekly_maintenance", out_dir)
    steps: list[dict] = []
    findings = _integrity(spark, data_dir)
    try:
        write_table(findings, f"{run}/integrity")
        findings = spark.read.parquet(f"{run}/integrity")
        bad = findings.filter(F.col("violations") > 0).count()
        steps.append({"step": "integrity_check", "outcome": "problems" if bad else "clean", "failed_rules": bad})
    except Exception as exc:
        steps.append({"step": "integrity_check", "outcome": "error", "error": str(exc)})
    try:
        write_table(fragmentation_report(spark, data_dir), f"{run}/fragmentation")
        steps.append({"step": "fragmentation_report", "outcome": "done"})
    except Exception as exc:
        steps.append({"step": "fragmentation_report", "outcome": "error", "error": str(exc)})
    staged = f"{run}/tables"
    current: dict[str, DataFrame] = {}
    for name in ["order_header", "order_detail", "product", "customer_account", "person"]:
        try:
            current[name], figures = compact_table(spark, table_path(data_dir, name), name, f"{staged}/{name}")
            steps.append({"step": "compact", "outcome": "left alone" if figures["action"] == "none" else "done", **figures})
        except Exception as exc:
            current[name] = read_table(spark, data_dir, name)
            steps.append({"step": "compact", "table": name, "outcome": "error", "error": str(exc)})
    try:
        seq = read_table(spark, data_dir, "change_feed").agg(F.max("seq")).first()[0]
        figures = snapshot_tables(spark, current, f"{run}/snapshot", seq).collect()
        steps.append(
            {"step": "full_snapshot", "outcome": "done", "tables": {r.table_name: r.row_count for r in figures}}
        )
    except Exception as exc:
        steps.append({"step": "full_snapshot", "outcome": "error", "error": str(exc)})
    write_marker(spark, f"{run}/_steps.json", json.dumps(steps, default=str))
    return findings


# DuckDB statements of the same results, used by the tests.
INTEGRITY_CHECK_SQL = """
WITH checks AS (
    SELECT 1 AS pos, 'order_header' AS table_name, 'duplicate_key' AS rule,
           (SELECT count(*) FROM (SELECT sales_order_id FROM order_header GROUP BY 1 HAVING count(*) > 1)) AS v
    UNION ALL SELECT 2, 'order_detail', 'duplicate_key',
           (SELECT count(*) FROM (SELECT sales_order_detail_id FROM order_detail GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 3, 'customer_account', 'duplicate_key',
           (SELECT count(*) FROM (SELECT customer_id FROM customer_account GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 4, 'person', 'duplicate_key',
           (SELECT count(*) FROM (SELECT business_entity_id FROM person GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 5, 'product', 'duplicate_key',
           (SELECT count(*) FROM (SELECT product_id FROM product GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 6, 'order_header', 'missing_customer',
           (SELECT count(DISTINCT sales_order_id) FROM order_header h
            WHERE NOT EXISTS (SELECT 1 FROM customer_account c WHERE c.customer_id = h.customer_id))
    UNION ALL SELECT 7, 'order_header', 'missing_sales_person',
           (SELECT count(DISTINCT sales_order_id) FROM order_header h WHERE sales_person_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM sales_person s WHERE s.business_entity_id = h.sales_person_id))
    UNION ALL SELECT 8, 'order_detail', 'missing_order',
           (SELECT count(DISTINCT sales_order_detail_id) FROM order_detail d
            WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.sales_order_id = d.sales_order_id))
    UNION ALL SELECT 9, 'order_detail', 'missing_product',
           (SELECT count(DISTINCT sales_order_detail_id) FROM order_detail d
            WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = d.product_id))
    UNION ALL SELECT 10, 'customer_account', 'missing_person',
           (SELECT count(DISTINCT customer_id) FROM customer_account c WHERE person_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM person p WHERE p.business_entity_id = c.person_id))
    UNION ALL SELECT 11, 'customer_account', 'no_owner',
           (SELECT count(DISTINCT customer_id) FROM customer_account WHERE person_id IS NULL AND store_id IS NULL))
SELECT table_name, rule, CAST(v AS BIGINT) AS violations FROM checks
"""

ORPHAN_ORDERS_SQL = """
SELECT DISTINCT sales_order_id, customer_id, order_date, total_due FROM order_header h
WHERE NOT EXISTS (SELECT 1 FROM customer_account c WHERE c.customer_id = h.customer_id)
"""

ORDER_TOTAL_RECONCILIATION_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
     d AS (SELECT DISTINCT * FROM order_detail),
     s AS (SELECT sales_order_id, CAST(sum(line_total) AS DECIMAL(29,4)) AS lines_total, count(*) AS line_count
           FROM d GROUP BY 1)
SELECT h.sales_order_id, h.sub_total, s.lines_total, CAST(h.sub_total - s.lines_total AS DECIMAL(29,4)) AS difference,
       s.line_count
FROM h JOIN s USING (sales_order_id)
WHERE abs(h.sub_total - s.lines_total) > 0.01
"""

BUILD_COVERING_COPIES_SQL = """
SELECT DISTINCT sales_order_id, CAST(order_date AS DATE) AS order_day, order_date, customer_id, total_due
FROM order_header
"""

ORACLE_SQL = {
    "orders_in_range_from_copy": ORDERS_IN_RANGE_SQL,
    "integrity_check": INTEGRITY_CHECK_SQL,
    "orphan_orders": ORPHAN_ORDERS_SQL,
    "order_total_reconciliation": ORDER_TOTAL_RECONCILIATION_SQL,
    "build_covering_copies": BUILD_COVERING_COPIES_SQL,
}
