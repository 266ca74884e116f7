"""Analytics jobs over the stored tables, each ``(spark, data_dir, **parameters) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import parse_ts, period_bounds, within
from ledgerlake.operators import analytics, identity, recommendations, scoring, sketches
from ledgerlake.plans.reports import DEFAULT_END, DEFAULT_START
from ledgerlake.sources.schemas import MONTHLY_TOTALS
from ledgerlake.sources.tables import (
    ensure_checkpoint_dir,
    new_run_dir,
    path_exists,
    read_clean,
    read_path,
    read_table,
    write_table,
)


def sales_by_territory_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sales_by_territory_month(read_clean(spark, data_dir, "order_header"))


def category_sales_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_sales_month(
        read_clean(spark, data_dir, "order_header"),
        read_table(spark, data_dir, "order_detail"),
        read_table(spark, data_dir, "product"),
    )


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_lifetime(
        read_table(spark, data_dir, "customer_account"), read_clean(spark, data_dir, "order_header")
    )


def new_vs_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.new_vs_returning(read_table(spark, data_dir, "order_header"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cohort_retention(read_table(spark, data_dir, "order_header"))


def rep_monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rep_monthly_leaderboard(
        read_clean(spark, data_dir, "order_header", F.col("sales_person_id").isNotNull())
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, k: int = 3
) -> DataFrame:
    lower, upper = period_bounds(start, end)
    return analytics.top_products_per_category(
        read_clean(spark, data_dir, "order_header", within(F.col("order_date"), lower, upper)),
        read_table(spark, data_dir, "order_detail"),
        read_table(spark, data_dir, "product"),
        lower,
        upper,
        k,
    )


def product_pairs_bought_together(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, min_orders: int = 5
) -> DataFrame:
    lower, upper = period_bounds(start, end)
    headers = read_table(spark, data_dir, "order_header").filter(within(F.col("order_date"), lower, upper))
    return analytics.product_pairs(headers, read_table(spark, data_dir, "order_detail"), lower, upper, min_orders)


def product_margin_report(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    lower, upper = period_bounds(start, end)
    return analytics.product_margins(
        read_clean(spark, data_dir, "order_header", within(F.col("order_date"), lower, upper)),
        read_table(spark, data_dir, "order_detail"),
        read_table(spark, data_dir, "product"),
        lower,
        upper,
    )


def late_order_report(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    late = F.col("loaded_at") > F.col("order_date") + F.expr(f"INTERVAL {int(days)} DAYS")
    return analytics.late_orders(read_clean(spark, data_dir, "order_header", late), days)


def late_order_restatement(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2025-07-01 00:00",
    totals_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Months changed by orders loaded at or after ``cutoff``, merged into the stored monthly totals.

    ``totals_dir`` holds the stored totals (one row per month); when absent they are the figures of the orders
    loaded before the cutoff. The merged totals are written as a new version under the run folder.
    """
    headers = read_clean(spark, data_dir, "order_header")
    run = new_run_dir(spark, "late_order_restatement", out_dir)
    # One pass over the orders gives both the old and the new figures of every month.
    write_table(analytics.restatement_figures(headers, parse_ts(cutoff)), f"{run}/_month_figures")
    figures = spark.read.parquet(f"{run}/_month_figures")
    if totals_dir and path_exists(spark, totals_dir):
        stored = read_path(spark, totals_dir, MONTHLY_TOTALS)
    else:
        stored = figures.filter(F.col("old_orders") > 0).select(
            "sales_year",
            "sales_month",
            F.col("old_orders").alias("total_orders"),
            F.col("old_revenue").alias("total_revenue"),
        )
    write_table(analytics.changed_months(figures), f"{run}/changed_months")
    changed = spark.read.parquet(f"{run}/changed_months")
    updates = changed.select(
        "sales_year", "sales_month", F.col("new_orders").alias("total_orders"), F.col("new_revenue").alias("total_revenue")
    )
    merged = stored.join(updates.select("sales_year", "sales_month"), ["sales_year", "sales_month"], "left_anti").unionByName(
        updates
    )
    write_table(merged, f"{run}/monthly_totals")
    return changed


def approx_unique_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_unique_customers_monthly(read_table(spark, data_dir, "order_header"))


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.order_value_quantiles(read_clean(spark, data_dir, "order_header"))


def heavy_hitter_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    lines = read_clean(spark, data_dir, "order_detail")
    ensure_checkpoint_dir(spark)
    # The per-product counts are materialised once; the line total is a single scalar read from them.
    counts = sketches.product_line_counts(lines).checkpoint(eager=True)
    total = counts.agg(F.sum("lines")).first()[0] or 0
    return sketches.heavy_hitters(counts, int(total), share)


def request_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.request_latency_percentiles(read_table(spark, data_dir, "request_log"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return identity.identity_groups(read_table(spark, data_dir, "person"))


def duplicate_email_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.duplicate_emails(read_table(spark, data_dir, "person"))


def customer_churn_scores(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01 00:00") -> DataFrame:
    return scoring.churn_scores(read_clean(spark, data_dir, "order_header"), parse_ts(cutoff))


def product_recommendations(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01 00:00", k: int = 10) -> DataFrame:
    """Up to ``k`` products that each customer has not bought yet, best first, learned from orders before ``cutoff``."""
    headers, lines = read_table(spark, data_dir, "order_header"), read_table(spark, data_dir, "order_detail")
    return recommendations.recommend_products(headers, lines, parse_ts(cutoff), k)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How recently, how often and how much each customer bought, scored from 1 to 5, to choose whom to address."""
    return scoring.rfm_scores(read_clean(spark, data_dir, "order_header"))


def monthly_revenue_forecast(
    spark: SparkSession, data_dir: str, start: str = "2025-01-01", horizon: int = 6
) -> DataFrame:
    return scoring.revenue_forecast(read_clean(spark, data_dir, "order_header"), parse_ts(start), horizon)


# DuckDB statements of exact results over the stored tables registered as views, used by the tests.
_PERIOD = "order_date >= TIMESTAMP '2024-01-01' AND order_date < TIMESTAMP '2025-01-01'"

SALES_BY_TERRITORY_MONTH_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header)
SELECT territory_id, CAST(year(order_date) AS INTEGER) AS sales_year, CAST(month(order_date) AS INTEGER) AS sales_month,
       count(DISTINCT sales_order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(total_due) AS DECIMAL(29,4)) AS total_revenue
FROM h GROUP BY 1, 2, 3
"""

CATEGORY_SALES_MONTH_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
     d AS (SELECT DISTINCT * FROM order_detail)
SELECT p.category_name, CAST(year(h.order_date) AS INTEGER) AS sales_year,
       CAST(month(h.order_date) AS INTEGER) AS sales_month,
       CAST(sum(d.order_qty) AS BIGINT) AS units, CAST(sum(d.line_total) AS DECIMAL(29,4)) AS revenue,
       count(DISTINCT d.sales_order_id) AS orders
FROM d JOIN h USING (sales_order_id) LEFT JOIN product p USING (product_id)
GROUP BY 1, 2, 3
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
     o AS (SELECT customer_id, count(DISTINCT sales_order_id) AS n, sum(total_due) AS s, min(order_date) AS f,
                  max(order_date) AS l FROM h GROUP BY 1)
SELECT c.customer_id, CAST(coalesce(o.n, 0) AS BIGINT) AS order_count,
       CAST(coalesce(o.s, 0) AS DECIMAL(29,4)) AS total_spent, o.f AS first_order_date, o.l AS last_order_date,
       CASE WHEN o.n IS NULL THEN NULL
            ELSE CAST(CAST(CAST(o.s * 10000 AS HUGEINT) // o.n AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(19,4)) END
           AS avg_order_value
FROM customer_account c LEFT JOIN o USING (customer_id)
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = """
WITH f AS (SELECT customer_id, date_trunc('month', min(order_date)) AS fm FROM order_header GROUP BY 1),
     a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM order_header)
SELECT CAST(year(m) AS INTEGER) AS sales_year, CAST(month(m) AS INTEGER) AS sales_month,
       count(*) AS active_customers, count(*) FILTER (WHERE m = fm) AS new_customers,
       count(*) - count(*) FILTER (WHERE m = fm) AS returning_customers
FROM a JOIN f USING (customer_id) GROUP BY m
"""

COHORT_RETENTION_SQL = """
WITH f AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cm FROM order_header GROUP BY 1),
     a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM order_header),
     sizes AS (SELECT cm, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(f.cm AS DATE) AS cohort_month,
       CAST((year(a.m) - year(f.cm)) * 12 + month(a.m) - month(f.cm) AS INTEGER) AS month_offset,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM a JOIN f USING (customer_id) JOIN sizes s ON s.cm = f.cm
GROUP BY 1, 2
"""

REP_MONTHLY_LEADERBOARD_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
     r AS (SELECT CAST(year(order_date) AS INTEGER) AS sales_year, CAST(month(order_date) AS INTEGER) AS sales_month,
                  sales_person_id, count(DISTINCT sales_order_id) AS total_orders,
                  CAST(sum(total_due) AS DECIMAL(29,4)) AS total_sales
           FROM h WHERE sales_person_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CAST(rank() OVER (PARTITION BY sales_year, sales_month ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
FROM r
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM order_header),
     d AS (SELECT DISTINCT * FROM order_detail),
     s AS (SELECT d.product_id, CAST(sum(order_qty) AS BIGINT) AS total_units_sold,
                  CAST(sum(line_total) AS DECIMAL(29,4)) AS total_revenue
           FROM d JOIN (SELECT sales_order_id FROM h WHERE {_PERIOD}) USING (sales_order_id) GROUP BY 1),
     r AS (SELECT p.category_name, s.*,
                  row_number() OVER (PARTITION BY p.category_name ORDER BY total_units_sold DESC, s.product_id) AS rn
           FROM s JOIN product p USING (product_id) WHERE p.category_name IS NOT NULL)
SELECT category_name, CAST(rn AS INTEGER) AS product_rank, product_id, total_units_sold, total_revenue
FROM r WHERE rn <= 3
"""

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT d.sales_order_id, d.product_id
           FROM order_detail d JOIN (SELECT DISTINCT sales_order_id FROM order_header WHERE {_PERIOD})
                USING (sales_order_id)),
     s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
     p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
           FROM b x JOIN b y ON x.sales_order_id = y.sales_order_id AND x.product_id < y.product_id
           GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.a AS product_a, p.b AS product_b, p.n AS orders_together, sa.n AS orders_with_a, sb.n AS orders_with_b
FROM p JOIN s sa ON sa.product_id = p.a JOIN s sb ON sb.product_id = p.b
"""

PRODUCT_MARGIN_REPORT_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM order_header),
     d AS (SELECT DISTINCT * FROM order_detail),
     s AS (SELECT d.product_id, CAST(sum(order_qty) AS BIGINT) AS units,
                  CAST(sum(line_total) AS DECIMAL(29,4)) AS revenue
           FROM d JOIN (SELECT sales_order_id FROM h WHERE {_PERIOD}) USING (sales_order_id) GROUP BY 1),
     m AS (SELECT s.*, CAST(s.units * p.standard_cost AS DECIMAL(38,4)) AS cost FROM s JOIN product p USING (product_id))
SELECT product_id, units, revenue, cost, CAST(revenue - cost AS DECIMAL(38,4)) AS margin,
       CASE WHEN revenue = 0 THEN NULL
            ELSE CAST(CAST(CAST((revenue - cost) * 10000 AS HUGEINT) * 10000 // CAST(revenue * 10000 AS HUGEINT)
                           AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(19,4)) END AS margin_ratio
FROM m
"""

LATE_ORDER_REPORT_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header)
SELECT CAST(year(order_date) AS INTEGER) AS sales_year, CAST(month(order_date) AS INTEGER) AS sales_month,
       count(*) AS late_orders, CAST(sum(total_due) AS DECIMAL(29,4)) AS late_revenue,
       CAST(max(floor((epoch(loaded_at) - epoch(order_date)) / 86400)) AS INTEGER) AS max_delay_days
FROM h WHERE loaded_at > order_date + INTERVAL 7 DAY
GROUP BY 1, 2
"""

LATE_ORDER_RESTATEMENT_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
     m AS (SELECT CAST(year(order_date) AS INTEGER) AS sales_year, CAST(month(order_date) AS INTEGER) AS sales_month,
                  count(*) FILTER (WHERE loaded_at < TIMESTAMP '2025-07-01') AS old_orders, count(*) AS new_orders,
                  CAST(coalesce(sum(total_due) FILTER (WHERE loaded_at < TIMESTAMP '2025-07-01'), 0) AS DECIMAL(29,4))
                      AS old_revenue,
                  CAST(sum(total_due) AS DECIMAL(29,4)) AS new_revenue
           FROM h GROUP BY 1, 2)
SELECT * FROM m WHERE old_orders <> new_orders OR old_revenue <> new_revenue
"""

DUPLICATE_EMAIL_REPORT_SQL = """
SELECT lower(rtrim(email_address)) AS email_key, count(*) AS person_count,
       list_sort(list(business_entity_id)) AS business_entity_ids
FROM person WHERE email_address IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (SELECT customer_id, max(order_date) AS last_order_date, count(*) AS order_count,
                  CAST(sum(total_due) AS DECIMAL(29,4)) AS total_spent
           FROM (SELECT DISTINCT ON (sales_order_id) * FROM order_header) GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""

ORACLE_SQL = {
    "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
    "sales_by_territory_month": SALES_BY_TERRITORY_MONTH_SQL,
    "category_sales_month": CATEGORY_SALES_MONTH_SQL,
    "customer_lifetime_summary": CUSTOMER_LIFETIME_SUMMARY_SQL,
    "new_vs_returning_customers": NEW_VS_RETURNING_CUSTOMERS_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "rep_monthly_leaderboard": REP_MONTHLY_LEADERBOARD_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "product_pairs_bought_together": PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL,
    "product_margin_report": PRODUCT_MARGIN_REPORT_SQL,
    "late_order_report": LATE_ORDER_REPORT_SQL,
    "late_order_restatement": LATE_ORDER_RESTATEMENT_SQL,
    "duplicate_email_report": DUPLICATE_EMAIL_REPORT_SQL,
}
