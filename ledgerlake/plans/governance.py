"""Monitoring and entitlement jobs over the request log and role entitlements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import governance
from ledgerlake.sources.tables import read_table


def long_running_requests(spark: SparkSession, data_dir: str, threshold_seconds: int = 30) -> DataFrame:
    return governance.long_running_requests(read_table(spark, data_dir, "request_log"), threshold_seconds)


def statement_cost_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost of each statement pattern in the request log, to find the queries most worth tuning."""
    return governance.statement_costs(read_table(spark, data_dir, "request_log"))


def dataset_usage_report(
    spark: SparkSession, data_dir: str, datasets: list[tuple[str, str]] | None = None
) -> DataFrame:
    listed = spark.createDataFrame(datasets or governance.USAGE_DATASETS, "schema_name string, table_name string")
    return governance.dataset_usage(read_table(spark, data_dir, "request_log"), listed)


def role_member_listing(spark: SparkSession, data_dir: str, roles: list[str] | None = None) -> DataFrame:
    return governance.role_members(read_table(spark, data_dir, "role_entitlement"), roles or governance.REVIEWED_ROLES)


def role_permission_listing(spark: SparkSession, data_dir: str, roles: list[str] | None = None) -> DataFrame:
    return governance.role_permissions(
        read_table(spark, data_dir, "role_entitlement"), roles or governance.REVIEWED_ROLES
    )


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return governance.access_review(
        read_table(spark, data_dir, "request_log"), read_table(spark, data_dir, "role_entitlement")
    )


def access_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return governance.access_summary(access_review(spark, data_dir))


def role_permission_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each permission granted to a role was used, so that unused ones can be revoked."""
    return governance.permission_usage(read_table(spark, data_dir, "request_log"), read_table(spark, data_dir, "role_entitlement"))


def quiet_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load of each hour of the week in the request log, to choose when weekly upkeep should run."""
    return governance.hourly_load(read_table(spark, data_dir, "request_log"))


# DuckDB statements of the same results, used by the tests.
DATASET_USAGE_REPORT_SQL = """
WITH ds(schema_name, table_name) AS (VALUES ('Sales', 'SalesOrderHeader'), ('Production', 'Product'),
                                            ('Sales', 'Customer'), ('dbo', 'CustomerArchive'), ('Sales', 'Store')),
     u AS (SELECT schema_name, table_name,
                  count(*) FILTER (WHERE access_kind = 'seek') AS user_seeks,
                  count(*) FILTER (WHERE access_kind = 'scan') AS user_scans,
                  count(*) FILTER (WHERE access_kind = 'lookup') AS user_lookups,
                  count(*) FILTER (WHERE access_kind = 'update') AS user_updates,
                  max(start_time) FILTER (WHERE access_kind = 'seek') AS last_user_seek,
                  max(start_time) FILTER (WHERE access_kind = 'scan') AS last_user_scan,
                  max(start_time) FILTER (WHERE access_kind = 'lookup') AS last_user_lookup,
                  max(start_time) FILTER (WHERE access_kind = 'update') AS last_user_update
           FROM request_log WHERE is_user_process GROUP BY 1, 2)
SELECT ds.schema_name, ds.table_name, u.user_seeks, u.user_scans, u.user_lookups, u.user_updates,
       u.last_user_seek, u.last_user_scan, u.last_user_lookup, u.last_user_update
FROM ds LEFT JOIN u ON u.schema_name = ds.schema_name AND u.table_name = ds.table_name
"""

ROLE_MEMBER_LISTING_SQL = """
SELECT DISTINCT role_name, member_name FROM role_entitlement
WHERE entry_kind = 'MEMBER' AND role_name IN ('sales_role', 'hr_role', 'dba_role')
"""

ROLE_PERMISSION_LISTING_SQL = """
SELECT DISTINCT class_desc, schema_name, table_name, permission_name, state_desc, role_name FROM role_entitlement
WHERE entry_kind = 'PERMISSION' AND role_name IN ('sales_role', 'hr_role', 'dba_role')
"""

ACCESS_REVIEW_SQL = """
WITH r AS (SELECT * FROM request_log
           WHERE schema_name IS NOT NULL AND table_name IS NOT NULL AND permission_name IS NOT NULL),
     m AS (SELECT DISTINCT role_name, lower(member_name) AS login FROM role_entitlement WHERE entry_kind = 'MEMBER'),
     p AS (SELECT * FROM role_entitlement WHERE entry_kind = 'PERMISSION'),
     hits AS (SELECT r.request_id, upper(p.state_desc) AS state
              FROM r JOIN m ON m.login = lower(r.login_name) JOIN p ON p.role_name = m.role_name
              WHERE (upper(p.permission_name) = upper(r.permission_name) OR upper(p.permission_name) = 'CONTROL')
                AND (upper(p.class_desc) = 'DATABASE'
                     OR (upper(p.class_desc) = 'SCHEMA' AND lower(p.schema_name) = lower(r.schema_name))
                     OR (upper(p.class_desc) = 'OBJECT_OR_COLUMN' AND lower(p.schema_name) = lower(r.schema_name)
                         AND lower(p.table_name) = lower(r.table_name))))
SELECT r.request_id, r.login_name, r.schema_name, r.table_name, r.permission_name,
       coalesce(bool_or(h.state = 'GRANT'), false) AND NOT coalesce(bool_or(h.state = 'DENY'), false) AS covered
FROM r LEFT JOIN hits h USING (request_id)
GROUP BY 1, 2, 3, 4, 5
"""

ACCESS_REVIEW_SUMMARY_SQL = f"""
WITH a AS ({ACCESS_REVIEW_SQL})
SELECT login_name, count(*) AS requests_checked, count(*) FILTER (WHERE NOT covered) AS uncovered_requests,
       count(DISTINCT (schema_name, table_name)) FILTER (WHERE NOT covered) AS uncovered_objects
FROM a GROUP BY 1
"""

ROLE_PERMISSION_USAGE_SQL = f"""
WITH a AS ({ACCESS_REVIEW_SQL}),
     g AS (SELECT DISTINCT role_name, class_desc, schema_name, table_name, permission_name FROM role_entitlement
           WHERE entry_kind = 'PERMISSION' AND upper(state_desc) = 'GRANT'),
     m AS (SELECT DISTINCT lower(role_name) AS role, lower(member_name) AS login FROM role_entitlement WHERE entry_kind = 'MEMBER'),
     c AS (SELECT a.*, m.role, r.start_time FROM a JOIN request_log r USING (request_id) JOIN m ON m.login = lower(a.login_name) WHERE covered)
SELECT g.role_name, g.class_desc, g.schema_name, g.table_name, g.permission_name,
       count(c.request_id) AS requests, count(DISTINCT c.login_name) AS logins, max(c.start_time) AS last_used
FROM g LEFT JOIN c ON c.role = lower(g.role_name) AND upper(g.permission_name) IN (upper(c.permission_name), 'CONTROL')
     AND (upper(g.class_desc) = 'DATABASE'
          OR (upper(g.class_desc) = 'SCHEMA' AND lower(g.schema_name) = lower(c.schema_name))
          OR (upper(g.class_desc) = 'OBJECT_OR_COLUMN' AND lower(g.schema_name) = lower(c.schema_name)
              AND lower(g.table_name) = lower(c.table_name)))
GROUP BY 1, 2, 3, 4, 5
"""

QUIET_HOURS_SQL = """
WITH h AS (SELECT unnest(generate_series(date_trunc('hour', min(start_time)), date_trunc('hour', max(start_time)), INTERVAL 1 HOUR)) AS h
           FROM request_log),
     r AS (SELECT epoch_us(start_time) AS start, epoch_us(start_time) + elapsed_us AS stop FROM request_log WHERE is_user_process),
     b AS (SELECT h, coalesce(sum(least(stop, epoch_us(h) + 3600000000) - greatest(start, epoch_us(h))) FILTER (WHERE stop IS NOT NULL), 0) AS busy
           FROM h LEFT JOIN r ON start < epoch_us(h) + 3600000000 AND stop > epoch_us(h) GROUP BY h),
     s AS (SELECT isodow(h)::INT AS day_of_week, hour(h)::INT AS hour_of_day, count(*) AS hours_logged, sum(busy)::BIGINT AS busy_us
           FROM b GROUP BY 1, 2)
SELECT *, busy_us / hours_logged AS avg_busy_us, rank() OVER (ORDER BY busy_us / hours_logged) AS quiet_rank FROM s
"""

ORACLE_SQL = {
    "role_permission_usage": ROLE_PERMISSION_USAGE_SQL,
    "quiet_hours": QUIET_HOURS_SQL,
    "dataset_usage_report": DATASET_USAGE_REPORT_SQL,
    "role_member_listing": ROLE_MEMBER_LISTING_SQL,
    "role_permission_listing": ROLE_PERMISSION_LISTING_SQL,
    "access_review": ACCESS_REVIEW_SQL,
    "access_review_summary": ACCESS_REVIEW_SUMMARY_SQL,
}
