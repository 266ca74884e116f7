"""Active customers, kept current from newly loaded orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import activity
from ledgerlake.sources.schemas import ORDER_HEADER
from ledgerlake.sources.tables import new_run_dir
from ledgerlake.streaming.jobs import drain, per_batch_writer, start_batches, stream_table

_BITMAPS = "month_no int, bucket long, customers binary"


def add_new_orders(spark: SparkSession, data_dir: str, store: str) -> None:
    """Add the customers of order files that ``store`` has not seen yet. A run that fails can simply be started again."""
    orders = stream_table(spark, data_dir, "order_header", ORDER_HEADER).select("customer_id", "order_date")
    drain([start_batches(orders, f"{store}/_checkpoints/orders", per_batch_writer(f"{store}/months", activity.month_bitmaps))])


def rolling_active_customers(spark: SparkSession, data_dir: str, store: str | None = None, months: int = 12) -> DataFrame:
    """Exact number of customers active in the last twelve months, for every month.

    ``store`` keeps each month's customers between runs, so that a later run reads only order files added since.
    """
    store = store or new_run_dir(spark, "active_customers")
    add_new_orders(spark, data_dir, store)
    return activity.rolling_active_customers(spark.read.schema(_BITMAPS).parquet(f"{store}/months"), months)


#: The same counts by a DuckDB statement over the stored orders.
ROLLING_ACTIVE_CUSTOMERS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS n FROM order_header),
c AS (SELECT unnest(range((SELECT min(n) FROM m), (SELECT max(n) + 1 FROM m))) AS n)
SELECT CAST(c.n // 12 AS INTEGER) AS sales_year, CAST(c.n % 12 + 1 AS INTEGER) AS sales_month,
       count(DISTINCT customer_id) AS active_customers
FROM c LEFT JOIN m ON m.n BETWEEN c.n - 11 AND c.n GROUP BY c.n
"""
