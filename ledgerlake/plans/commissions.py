"""What sales reps earn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.commission import commission_statements
from ledgerlake.plans.upkeep import covering_copy
from ledgerlake.sources.buckets import read_bucketed
from ledgerlake.sources.tables import new_run_dir, read_table


def sales_commission_statement(spark: SparkSession, data_dir: str, copies_dir: str | None = None) -> DataFrame:
    """Monthly commission of every rep, with the year's sales so far and the bonus once the quota is reached.

    Orders come from the covering copy by sales rep, which is written to ``copies_dir`` if absent.
    """
    path = covering_copy(spark, data_dir, copies_dir or new_run_dir(spark, "covering_copies"), "orders_by_rep_date")
    return commission_statements(read_bucketed(spark, path), read_table(spark, data_dir, "sales_person"))


SALES_COMMISSION_STATEMENT_SQL = """
WITH h AS (SELECT DISTINCT ON (sales_order_id) * FROM order_header),
m AS (SELECT sales_person_id, CAST(year(order_date) AS INTEGER) AS sales_year, CAST(month(order_date) AS INTEGER) AS sales_month,
             CAST(sum(total_due) AS DECIMAL(29,4)) AS total_sales
      FROM h WHERE sales_person_id IS NOT NULL GROUP BY ALL),
y AS (SELECT *, CAST(sum(total_sales) OVER (PARTITION BY sales_person_id, sales_year ORDER BY sales_month) AS DECIMAL(29,4)) AS ytd
      FROM m),
r AS (SELECT y.*, p.bonus, p.commission_pct, coalesce(p.sales_quota <> 0 AND ytd >= p.sales_quota, false) AS reached
      FROM y JOIN sales_person p ON p.business_entity_id = y.sales_person_id)
SELECT sales_person_id, sales_year, sales_month, total_sales, CAST(total_sales AS DOUBLE) * commission_pct AS commission,
       ytd AS year_to_date_sales,
       CAST(CASE WHEN reached AND sales_month = min(CASE WHEN reached THEN sales_month END)
                                                OVER (PARTITION BY sales_person_id, sales_year)
                 THEN bonus ELSE 0 END AS DECIMAL(19,4)) AS bonus_due
FROM r
"""

ORACLE_SQL = {"sales_commission_statement": SALES_COMMISSION_STATEMENT_SQL}
