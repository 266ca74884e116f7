"""Report jobs: read the stored tables from a data folder and run one report with its default parameters.

Each job takes ``(spark, data_dir)`` plus keyword parameters, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ledgerlake.functions import parse_ts, period_bounds, within
from ledgerlake.operators import reports
from ledgerlake.sources.tables import read_clean, read_table

DEFAULT_START = "2024-01-01"
DEFAULT_END = "2024-12-31"


def monthly_sales_report(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Monthly totals with header amounts repeated once per order line (the line grain)."""
    lower, upper = period_bounds(start, end)
    headers = read_clean(spark, data_dir, "order_header", within(F.col("order_date"), lower, upper))
    return reports.monthly_sales(headers, read_table(spark, data_dir, "order_detail"), lower, upper, "line")


def monthly_sales_by_order(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Monthly totals with each order that has lines counted once (the order grain)."""
    lower, upper = period_bounds(start, end)
    headers = read_clean(spark, data_dir, "order_header", within(F.col("order_date"), lower, upper))
    return reports.monthly_sales(headers, read_table(spark, data_dir, "order_detail"), lower, upper, "order")


def top_selling_products(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, n: int = 10
) -> DataFrame:
    lower, upper = period_bounds(start, end)
    return reports.top_products(
        read_clean(spark, data_dir, "order_header", within(F.col("order_date"), lower, upper)),
        read_table(spark, data_dir, "order_detail"),
        read_table(spark, data_dir, "product"),
        lower,
        upper,
        n,
    )


def sales_rep_performance(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    lower, upper = period_bounds(start, end)
    return reports.sales_rep_performance(
        read_clean(spark, data_dir, "order_header", within(F.col("order_date"), lower, upper)),
        read_table(spark, data_dir, "sales_person"),
        read_table(spark, data_dir, "person"),
        lower,
        upper,
    )


def orders_in_range(
    spark: SparkSession,
    data_dir: str,
    lower: str = "2024-01-01 00:00",
    upper: str = "2025-01-01 00:00",
    ordered: bool = False,
    copies_dir: str | None = None,
) -> DataFrame:
    """Orders in a range with the buyer's account and name.

    With ``copies_dir`` (a folder written by ``plans.upkeep.build_covering_copies``) the orders come from the copy
    sorted by order day, which holds one row per order; a range on ``order_day`` lets the scan skip files outside
    the period before the exact timestamp range is applied.
    """
    lo, hi = parse_ts(lower), parse_ts(upper)
    if copies_dir:
        days = (F.col("order_day") >= F.lit(lo.date())) & (F.col("order_day") <= F.lit(hi.date()))
        headers = spark.read.parquet(f"{copies_dir}/orders_by_date").filter(days & within(F.col("order_date"), lo, hi))
    else:
        headers = read_clean(spark, data_dir, "order_header", within(F.col("order_date"), lo, hi))
    return reports.orders_in_range(
        headers,
        read_table(spark, data_dir, "customer_account"),
        read_table(spark, data_dir, "person"),
        parse_ts(lower),
        parse_ts(upper),
        ordered,
    )


def product_search(
    spark: SparkSession, data_dir: str, prefix: str = "Mountain", floor: int = 100, ordered: bool = False
) -> DataFrame:
    return reports.product_search(read_table(spark, data_dir, "product"), prefix, floor, ordered=ordered)


def rep_revenue_since(spark: SparkSession, data_dir: str, since: str = "2024-01-01 00:00") -> DataFrame:
    return reports.rep_revenue_since(
        read_clean(spark, data_dir, "order_header", within(F.col("order_date"), parse_ts(since), None)),
        read_table(spark, data_dir, "sales_person"),
        read_table(spark, data_dir, "person"),
        parse_ts(since),
    )


def repeat_customers(spark: SparkSession, data_dir: str, min_orders: int = 3, ordered: bool = False) -> DataFrame:
    return reports.repeat_customers(
        read_clean(spark, data_dir, "order_header"),
        read_table(spark, data_dir, "customer_account"),
        read_table(spark, data_dir, "person"),
        min_orders,
        ordered,
    )


def inactive_customers(
    spark: SparkSession, data_dir: str, as_of: str = "2025-07-01 00:00", months: int = 36, ordered: bool = False
) -> DataFrame:
    return reports.inactive_customers(
        read_table(spark, data_dir, "customer_account"),
        read_table(spark, data_dir, "order_header"),
        read_table(spark, data_dir, "person"),
        as_of,
        months,
        ordered,
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_profiles(
        read_table(spark, data_dir, "customer_account"), read_table(spark, data_dir, "person")
    )


# DuckDB statements of the same reports over the stored tables registered as views under their names, used by
# the tests. Money division truncates to 4 decimals: whole ten-thousandths by integer division.
_PERIOD = "order_date >= TIMESTAMP '2024-01-01' AND order_date < TIMESTAMP '2025-01-01'"

MONTHLY_SALES_REPORT_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM order_header),
     d AS (SELECT DISTINCT * FROM order_detail),
     j AS (SELECT h.*, d.order_qty FROM h JOIN d USING (sales_order_id) WHERE {_PERIOD})
SELECT CAST(year(order_date) AS INTEGER) AS sales_year,
       CAST(month(order_date) AS INTEGER) AS sales_month,
       monthname(min(order_date)) AS month_name,
       count(DISTINCT sales_order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(sub_total) AS DECIMAL(29,4)) AS total_sub_total,
       CAST(sum(tax_amt) AS DECIMAL(29,4)) AS total_tax,
       CAST(sum(freight) AS DECIMAL(29,4)) AS total_freight,
       CAST(sum(total_due) AS DECIMAL(29,4)) AS total_revenue,
       CAST(CAST(CAST(sum(total_due) * 10000 AS HUGEINT) // count(*) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(19,4))
           AS avg_order_value,
       CAST(sum(order_qty) AS BIGINT) AS total_units_sold
FROM j
GROUP BY 1, 2
"""

MONTHLY_SALES_BY_ORDER_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM order_header),
     d AS (SELECT DISTINCT * FROM order_detail),
     u AS (SELECT sales_order_id, sum(order_qty) AS units FROM d GROUP BY 1),
     j AS (SELECT h.*, u.units FROM h JOIN u USING (sales_order_id) WHERE {_PERIOD})
SELECT CAST(year(order_date) AS INTEGER) AS sales_year,
       CAST(month(order_date) AS INTEGER) AS sales_month,
       monthname(min(order_date)) AS month_name,
       count(DISTINCT sales_order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(sub_total) AS DECIMAL(29,4)) AS total_sub_total,
       CAST(sum(tax_amt) AS DECIMAL(29,4)) AS total_tax,
       CAST(sum(freight) AS DECIMAL(29,4)) AS total_freight,
       CAST(sum(total_due) AS DECIMAL(29,4)) AS total_revenue,
       CAST(CAST(CAST(sum(total_due) * 10000 AS HUGEINT) // count(*) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(19,4))
           AS avg_order_value,
       CAST(sum(units) AS BIGINT) AS total_units_sold
FROM j
GROUP BY 1, 2
"""

TOP_SELLING_PRODUCTS_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM order_header),
     d AS (SELECT DISTINCT * FROM order_detail),
     l AS (SELECT d.* FROM d JOIN (SELECT sales_order_id FROM h WHERE {_PERIOD}) USING (sales_order_id)),
     s AS (SELECT product_id, sum(order_qty) AS units, sum(line_total) AS revenue, sum(unit_price) AS price_sum,
                  count(*) AS n, count(DISTINCT sales_order_id) AS times_ordered
           FROM l GROUP BY 1)
SELECT s.product_id, p.name AS product_name, p.category_name AS category, p.subcategory_name AS sub_category,
       CAST(units AS BIGINT) AS total_units_sold, CAST(revenue AS DECIMAL(29,4)) AS total_revenue,
       CAST(CAST(CAST(price_sum * 10000 AS HUGEINT) // n AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(19,4))
           AS avg_selling_price,
       p.list_price, times_ordered
FROM s JOIN product p USING (product_id)
ORDER BY units DESC, product_id
LIMIT 10
"""

SALES_REP_PERFORMANCE_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM order_header),
     o AS (SELECT sales_person_id, count(DISTINCT sales_order_id) AS n, count(DISTINCT customer_id) AS c,
                  sum(total_due) AS s
           FROM h WHERE {_PERIOD} AND sales_person_id IS NOT NULL GROUP BY 1),
     r AS (SELECT sp.business_entity_id AS sales_person_id, p.first_name || ' ' || p.last_name AS full_name,
                  sp.job_title, sp.territory_name AS sales_territory,
                  CAST(coalesce(o.n, 0) AS BIGINT) AS total_orders,
                  CAST(coalesce(o.c, 0) AS BIGINT) AS unique_customers,
                  CAST(coalesce(o.s, 0) AS DECIMAL(29,4)) AS total_sales, sp.sales_quota
           FROM sales_person sp
           JOIN person p ON p.business_entity_id = sp.business_entity_id
           LEFT JOIN o ON o.sales_person_id = sp.business_entity_id)
SELECT sales_person_id, full_name, job_title, sales_territory, total_orders, unique_customers, total_sales,
       CASE WHEN total_orders = 0 THEN CAST(0 AS DECIMAL(19,4))
            ELSE CAST(CAST(CAST(total_sales * 10000 AS HUGEINT) // total_orders AS DECIMAL(38,0)) * 0.0001
                      AS DECIMAL(19,4)) END AS avg_order_value,
       sales_quota,
       CASE WHEN sales_quota IS NULL OR sales_quota = 0 THEN NULL
            ELSE CAST(CAST(CAST(total_sales * 10000 AS HUGEINT) * 10000 // CAST(sales_quota * 10000 AS HUGEINT)
                           AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS quota_attainment_pct,
       CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
FROM r
"""

ORDERS_IN_RANGE_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM order_header)
SELECT h.sales_order_id, h.order_date, h.total_due, c.account_number, p.first_name, p.last_name
FROM h
JOIN customer_account c ON c.customer_id = h.customer_id
JOIN person p ON p.business_entity_id = c.person_id
WHERE {_PERIOD}
"""

PRODUCT_SEARCH_SQL = """
SELECT product_id, name, list_price, standard_cost, subcategory_name, category_name
FROM product
WHERE lower(substr(name, 1, 8)) = 'mountain' AND list_price > 100
"""

REP_REVENUE_SINCE_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
     o AS (SELECT sales_person_id, count(DISTINCT sales_order_id) AS n, sum(total_due) AS s
           FROM h WHERE order_date >= TIMESTAMP '2024-01-01' AND sales_person_id IS NOT NULL GROUP BY 1)
SELECT sp.business_entity_id, p.first_name, p.last_name, sp.sales_quota, sp.sales_ytd, sp.sales_last_year,
       o.n AS total_orders, CAST(o.s AS DECIMAL(29,4)) AS total_revenue
FROM o
JOIN sales_person sp ON sp.business_entity_id = o.sales_person_id
JOIN person p ON p.business_entity_id = sp.business_entity_id
"""

REPEAT_CUSTOMERS_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
     o AS (SELECT customer_id, count(DISTINCT sales_order_id) AS n, sum(total_due) AS s, max(order_date) AS last
           FROM h GROUP BY 1 HAVING count(DISTINCT sales_order_id) > 2)
SELECT o.customer_id, p.first_name, p.last_name, o.n AS number_of_orders, CAST(o.s AS DECIMAL(29,4)) AS total_spent,
       o.last AS last_order_date
FROM o
JOIN customer_account c ON c.customer_id = o.customer_id
JOIN person p ON p.business_entity_id = c.person_id
"""

INACTIVE_CUSTOMERS_SQL = """
WITH last AS (SELECT customer_id, max(order_date) AS last_order_date FROM order_header GROUP BY 1)
SELECT c.customer_id, p.first_name, p.last_name, l.last_order_date,
       CASE WHEN l.last_order_date IS NULL THEN 'Never ordered'
            ELSE CAST((2025 - year(l.last_order_date)) * 12 + (7 - month(l.last_order_date)) AS VARCHAR)
                 || ' months ago' END AS inactivity_note
FROM customer_account c
LEFT JOIN last l ON l.customer_id = c.customer_id
LEFT JOIN person p ON p.business_entity_id = c.person_id
WHERE l.last_order_date IS NULL OR l.last_order_date < TIMESTAMP '2022-07-01'
"""

CUSTOMER_PROFILES_SQL = """
SELECT c.customer_id, p.first_name, p.last_name, p.email_address AS email, p.phone_number AS phone,
       p.address_line1, p.city, p.postal_code
FROM customer_account c
JOIN person p ON p.business_entity_id = c.person_id
WHERE p.email_address IS NOT NULL AND p.phone_number IS NOT NULL AND p.address_line1 IS NOT NULL
"""

ORACLE_SQL = {
    "monthly_sales_report": MONTHLY_SALES_REPORT_SQL,
    "monthly_sales_by_order": MONTHLY_SALES_BY_ORDER_SQL,
    "top_selling_products": TOP_SELLING_PRODUCTS_SQL,
    "sales_rep_performance": SALES_REP_PERFORMANCE_SQL,
    "orders_in_range": ORDERS_IN_RANGE_SQL,
    "product_search": PRODUCT_SEARCH_SQL,
    "rep_revenue_since": REP_REVENUE_SINCE_SQL,
    "repeat_customers": REPEAT_CUSTOMERS_SQL,
    "inactive_customers": INACTIVE_CUSTOMERS_SQL,
    "customer_profiles": CUSTOMER_PROFILES_SQL,
}
