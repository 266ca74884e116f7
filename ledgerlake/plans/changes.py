"""Change-feed jobs: classification, audit trails, alerts, the alert outbox and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.operators import changes, feed_review
from ledgerlake.sources.schemas import ALERT_OUTBOX, AUDIT, CUSTOMER_IMAGE, PRODUCT_IMAGE
from ledgerlake.sources.tables import new_run_dir, path_exists, read_clean, read_path, read_table, write_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_clean(spark, data_dir, "change_feed")


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.classify_changes(_feed(spark, data_dir))


def append_rows(spark: SparkSession, rows: DataFrame, run: str, target: str, schema: StructType, key: list[str]) -> DataFrame:
    """Write ``rows`` once into the run folder, append to the table at ``target`` those whose ``key`` it lacks, and return
    all of them.

    A job can therefore run again on the same table, also after an append that failed halfway: every row is there once.
    """
    staged = f"{run}/_appended"
    write_table(rows.select(*schema.fieldNames()), staged)
    written = read_path(spark, staged, schema)
    new = written
    if path_exists(spark, target):
        new = written.join(read_path(spark, target, schema).select(*key), key, "left_anti").select(*schema.fieldNames())
    new.write.mode("append").parquet(target)
    return written


def _audit_job(spark: SparkSession, data_dir: str, table: str, audit_dir: str | None, out_dir: str | None) -> DataFrame:
    run = new_run_dir(spark, "audit", out_dir)
    rows = changes.audit_trail(_feed(spark, data_dir), table)
    return append_rows(spark, rows, run, audit_dir or f"{run}/audit", AUDIT, ["seq"])


def customer_audit_trail(
    spark: SparkSession, data_dir: str, audit_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Audit rows for customer changes, appended to the audit table (a new one under the run folder by default)."""
    return _audit_job(spark, data_dir, changes.CUSTOMER_TABLE, audit_dir, out_dir)


def product_audit_trail(
    spark: SparkSession, data_dir: str, audit_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    return _audit_job(spark, data_dir, changes.PRODUCT_TABLE, audit_dir, out_dir)


def delete_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.delete_alerts(_feed(spark, data_dir))


def sensitive_update_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.sensitive_update_alerts(_feed(spark, data_dir))


def price_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.price_change_alerts(_feed(spark, data_dir))


def alert_outbox(
    spark: SparkSession,
    data_dir: str,
    recipients: str = "dba-alerts@example.com",
    outbox_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """All alerts as messages, appended to the outbox table; returns the appended rows as written."""
    run = new_run_dir(spark, "alert_outbox", out_dir)
    rows = changes.alert_outbox(_feed(spark, data_dir), recipients)
    return append_rows(spark, rows, run, outbox_dir or f"{run}/alert_outbox", ALERT_OUTBOX, ["statement_id", "alert_type"])


def recent_audit_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return changes.recent_audit(changes.all_audit_rows(_feed(spark, data_dir)), n)


def audit_activity_by_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.activity_by_actor(_feed(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.product_price_history(_feed(spark, data_dir))


def customer_change_velocity(spark: SparkSession, data_dir: str, max_changes: int = 3) -> DataFrame:
    """Changes per customer and month, to flag accounts that are edited unusually often."""
    return feed_review.change_velocity(_feed(spark, data_dir), max_changes)


def change_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that do not continue what earlier ones left; look here before merging, restoring or mirroring from the feed."""
    accounts, products = read_table(spark, data_dir, "customer_account"), read_table(spark, data_dir, "product")
    return feed_review.feed_gaps(_feed(spark, data_dir), accounts, products)


def price_change_impact(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Sales of each product before and after every change of its list price."""
    headers, lines = read_clean(spark, data_dir, "order_header"), read_table(spark, data_dir, "order_detail")
    return feed_review.price_change_impact(_feed(spark, data_dir), headers, lines, days)


# DuckDB statements of the same results over the stored change feed, used by the tests. ``_ACTIONS`` keeps one
# row per seq and labels each change.
_ACTIONS = """
f AS (SELECT * FROM change_feed QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
a AS (SELECT *,
             CASE WHEN table_name = 'Sales.Customer' THEN customer_before IS NOT NULL
                  ELSE product_before IS NOT NULL END AS hb,
             CASE WHEN table_name = 'Sales.Customer' THEN customer_after IS NOT NULL
                  ELSE product_after IS NOT NULL END AS ha,
             CASE WHEN table_name = 'Sales.Customer' THEN customer_id ELSE product_id END AS rid
      FROM f),
c AS (SELECT *, CASE WHEN hb AND ha THEN 'UPDATE' WHEN ha THEN 'INSERT' ELSE 'DELETE' END AS action_type FROM a)
"""

CLASSIFY_CHANGES_SQL = f"""
WITH {_ACTIONS}
SELECT seq, statement_id, table_name, rid AS record_id, action_type FROM c
"""

CUSTOMER_AUDIT_TRAIL_SQL = f"""
WITH {_ACTIONS}
SELECT seq, seq AS audit_id, 'Sales.Customer' AS table_name, action_type, CAST(rid AS VARCHAR) AS record_id,
       actor AS action_user, changed_at AS action_date_time,
       CASE action_type
           WHEN 'INSERT' THEN 'New customer added with CustomerID: ' || CAST(rid AS VARCHAR)
           WHEN 'UPDATE' THEN 'Customer info updated for CustomerID: ' || CAST(rid AS VARCHAR)
           ELSE 'The record that was deleted by ' || actor || ' belong to customer with CustomerId: '
                || CAST(rid AS VARCHAR) END AS description
FROM (SELECT * REPLACE (coalesce(rid, customer_after.customer_id, customer_before.customer_id) AS rid) FROM c)
WHERE table_name = 'Sales.Customer'
"""

PRODUCT_AUDIT_TRAIL_SQL = f"""
WITH {_ACTIONS}
SELECT seq, seq AS audit_id, 'Production.Product' AS table_name, action_type, CAST(rid AS VARCHAR) AS record_id,
       actor AS action_user, changed_at AS action_date_time,
       CASE action_type
           WHEN 'INSERT' THEN 'New product created. ProductID: ' || CAST(rid AS VARCHAR)
           WHEN 'UPDATE' THEN 'Product details updated. ProductID: ' || CAST(rid AS VARCHAR)
           ELSE 'Product deleted by ' || actor || '. ProductID: ' || CAST(rid AS VARCHAR) END AS description
FROM c WHERE table_name = 'Production.Product'
"""

_ALERT_FLAGS = f"""
WITH {_ACTIONS},
q AS (SELECT *,
             action_type = 'DELETE' AS is_delete,
             coalesce(table_name = 'Sales.Customer' AND action_type = 'UPDATE'
                      AND list_contains(set_columns, 'person_id'), false) AS is_sensitive,
             coalesce(table_name = 'Production.Product' AND action_type = 'UPDATE'
                      AND list_contains(set_columns, 'list_price')
                      AND CASE WHEN product_before.list_price > 0 THEN
                              CAST(abs(product_after.list_price - product_before.list_price) * 10000 AS HUGEINT)
                              * 10000 // CAST(product_before.list_price * 10000 AS HUGEINT) > 1000 END,
                      false) AS is_price
      FROM c),
s AS (SELECT statement_id, any_value(table_name) AS table_name, min(changed_at) AS raised_at,
             count(*) FILTER (WHERE is_delete) AS deletes,
             count(*) FILTER (WHERE is_sensitive) AS sensitive,
             count(*) FILTER (WHERE is_price) AS price_moves
      FROM q GROUP BY 1)
"""

DELETE_ALERTS_SQL = f"""
{_ALERT_FLAGS}
SELECT table_name, statement_id, 'delete' AS alert_type,
       CASE WHEN table_name = 'Sales.Customer' THEN 'CRITICAL: Customer Record Deleted'
            ELSE 'ALERT: Product Record Deleted' END AS subject,
       CASE WHEN table_name = 'Sales.Customer' THEN 'A customer record has been removed from the system.'
            ELSE 'A product has been removed from the inventory.' END AS body,
       raised_at, deletes AS row_count
FROM s WHERE deletes > 0
"""

SENSITIVE_UPDATE_ALERTS_SQL = f"""
{_ALERT_FLAGS}
SELECT table_name, statement_id, 'sensitive_update' AS alert_type,
       'SECURITY ALERT: Sensitive Customer Data Modified' AS subject,
       'A critical update occurred: PersonID or AccountNumber was modified.' AS body,
       raised_at, sensitive AS row_count
FROM s WHERE sensitive > 0
"""

PRICE_CHANGE_ALERTS_SQL = f"""
{_ALERT_FLAGS}
SELECT table_name, statement_id, 'price_change' AS alert_type, 'PRICE ALERT: Significant Price Change' AS subject,
       'A product price has been changed by more than 10%. Please review.' AS body,
       raised_at, price_moves AS row_count
FROM s WHERE price_moves > 0
"""

ALERT_OUTBOX_SQL = f"""
WITH alerts AS (
    SELECT * FROM ({DELETE_ALERTS_SQL})
    UNION ALL SELECT * FROM ({SENSITIVE_UPDATE_ALERTS_SQL})
    UNION ALL SELECT * FROM ({PRICE_CHANGE_ALERTS_SQL}))
SELECT *, 'dba-alerts@example.com' AS recipients FROM alerts
"""

RECENT_AUDIT_ROWS_SQL = f"""
SELECT * FROM (SELECT * FROM ({CUSTOMER_AUDIT_TRAIL_SQL}) UNION ALL SELECT * FROM ({PRODUCT_AUDIT_TRAIL_SQL}))
ORDER BY action_date_time DESC, seq DESC LIMIT 20
"""

AUDIT_ACTIVITY_BY_ACTOR_SQL = f"""
WITH {_ACTIONS}
SELECT actor, table_name, action_type, CAST(changed_at AS DATE) AS change_day, count(DISTINCT seq) AS rows_changed,
       count(DISTINCT statement_id) AS statements, count(DISTINCT rid) AS distinct_records
FROM c GROUP BY 1, 2, 3, 4
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH {_ACTIONS},
e AS (SELECT product_id, seq, changed_at, action_type, product_after.list_price AS list_price,
             action_type = 'INSERT' OR (action_type = 'UPDATE'
                 AND product_after.list_price IS DISTINCT FROM product_before.list_price) AS is_start
      FROM c WHERE table_name = 'Production.Product' AND product_id IS NOT NULL),
k AS (SELECT *, lead(changed_at) OVER (PARTITION BY product_id ORDER BY seq) AS nxt
      FROM e WHERE is_start OR action_type = 'DELETE')
SELECT product_id, seq, list_price, changed_at AS valid_from, nxt AS valid_to FROM k WHERE is_start
"""

_RECORDS = """
f AS (SELECT DISTINCT ON (seq) *,
             CASE WHEN table_name = 'Sales.Customer'
                  THEN coalesce(customer_id, customer_after.customer_id, customer_before.customer_id)
                  ELSE coalesce(product_id, product_after.product_id, product_before.product_id) END AS rid
      FROM change_feed)
"""

CUSTOMER_CHANGE_VELOCITY_SQL = f"""
WITH {_RECORDS}
SELECT rid AS customer_id, CAST(date_trunc('month', changed_at) AS DATE) AS change_month, count(*) AS changes,
       count(*) > 3 AS unusual
FROM f WHERE table_name = 'Sales.Customer' AND rid IS NOT NULL GROUP BY 1, 2
"""

PRICE_CHANGE_IMPACT_SQL = f"""
WITH {_RECORDS},
h AS (SELECT DISTINCT ON (sales_order_id) * FROM order_header),
s AS (SELECT d.*, h.order_date FROM (SELECT DISTINCT ON (sales_order_detail_id) * FROM order_detail) d
      JOIN h USING (sales_order_id)),
p AS (SELECT seq, rid AS product_id, changed_at, product_before.list_price AS old_price,
             product_after.list_price AS new_price
      FROM f WHERE table_name = 'Production.Product' AND product_before IS NOT NULL AND product_after IS NOT NULL
        AND product_before.list_price IS DISTINCT FROM product_after.list_price)
SELECT p.*,
       CAST(coalesce(sum(order_qty) FILTER (WHERE order_date < changed_at), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(order_qty) FILTER (WHERE order_date >= changed_at), 0) AS BIGINT) AS units_after,
       CAST(coalesce(sum(line_total) FILTER (WHERE order_date < changed_at), 0) AS DECIMAL(29,4)) AS revenue_before,
       CAST(coalesce(sum(line_total) FILTER (WHERE order_date >= changed_at), 0) AS DECIMAL(29,4)) AS revenue_after,
       coalesce(changed_at + INTERVAL 30 DAY <= (SELECT max(order_date) FROM h), false) AS after_complete
FROM p LEFT JOIN s ON s.product_id = p.product_id AND order_date >= changed_at - INTERVAL 30 DAY
                  AND order_date < changed_at + INTERVAL 30 DAY
GROUP BY ALL
"""


def _gaps_sql(table: str, entity: str, stored: str, fields: list[str]) -> str:
    key = f"{entity}_id"
    image = ", ".join(f"{f} := {f}" for f in fields)
    differ = ", ".join(f"CASE WHEN expected.{f} IS DISTINCT FROM before.{f} THEN '{f}' END" for f in fields)
    return f"""
SELECT seq, '{table}' AS table_name, rid AS record_id,
       CASE WHEN before IS NULL THEN 'no_before_image' WHEN expected IS NULL THEN 'unexpected_before_image'
            ELSE 'different_values' END AS finding,
       CASE WHEN before IS NULL OR expected IS NULL THEN []
            ELSE list_filter([{differ}], lambda x: x IS NOT NULL) END AS differing_columns
FROM (SELECT seq, rid, {entity}_before AS before,
             CASE WHEN row_number() OVER w = 1
                  THEN (SELECT struct_pack({image}) FROM {stored} t WHERE t.{key} = rid)
                  ELSE lag({entity}_after) OVER w END AS expected
      FROM f WHERE table_name = '{table}' AND rid IS NOT NULL WINDOW w AS (PARTITION BY rid ORDER BY seq))
WHERE before IS DISTINCT FROM expected"""


CHANGE_FEED_GAPS_SQL = f"""
WITH {_RECORDS}
{_gaps_sql("Sales.Customer", "customer", "customer_account", CUSTOMER_IMAGE.fieldNames())}
UNION ALL
{_gaps_sql("Production.Product", "product", "product", PRODUCT_IMAGE.fieldNames())}
"""

ORACLE_SQL = {
    "customer_change_velocity": CUSTOMER_CHANGE_VELOCITY_SQL,
    "change_feed_gaps": CHANGE_FEED_GAPS_SQL,
    "price_change_impact": PRICE_CHANGE_IMPACT_SQL,
    "classify_changes": CLASSIFY_CHANGES_SQL,
    "customer_audit_trail": CUSTOMER_AUDIT_TRAIL_SQL,
    "product_audit_trail": PRODUCT_AUDIT_TRAIL_SQL,
    "delete_alerts": DELETE_ALERTS_SQL,
    "sensitive_update_alerts": SENSITIVE_UPDATE_ALERTS_SQL,
    "price_change_alerts": PRICE_CHANGE_ALERTS_SQL,
    "alert_outbox": ALERT_OUTBOX_SQL,
    "recent_audit_rows": RECENT_AUDIT_ROWS_SQL,
    "audit_activity_by_actor": AUDIT_ACTIVITY_BY_ACTOR_SQL,
    "product_price_history": PRODUCT_PRICE_HISTORY_SQL,
}
