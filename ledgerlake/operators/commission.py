"""Monthly commission statements of sales reps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.functions import MONEY, TOTAL


def commission_statements(orders: DataFrame, reps: DataFrame) -> DataFrame:
    """Sales, commission, sales of the year so far and bonus, for each rep and month with an order.

    The bonus falls due in the first month of a year in which the year's sales reach the rep's quota. A rep without a
    quota, or with a quota of 0, gets none. Orders without a rep or with an unknown one are left out.

    From ``orders`` kept in buckets by rep, everything up to the statement is computed where the rows lie.
    """
    rep = F.col("sales_person_id")
    months = (
        orders.filter(rep.isNotNull())
        .groupBy("sales_person_id", F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month"))
        .agg(F.sum("total_due").cast(TOTAL).alias("total_sales"))
    )
    # At most twelve rows for each rep and year.
    so_far = Window.partitionBy("sales_person_id", "sales_year").orderBy("sales_month").rowsBetween(Window.unboundedPreceding, 0)
    known = reps.select("business_entity_id", "sales_quota", "bonus", "commission_pct")
    yearly = months.withColumn("year_to_date_sales", F.sum("total_sales").over(so_far).cast(TOTAL)).join(known, rep == F.col("business_entity_id"))
    reached = F.coalesce((F.col("sales_quota") != 0) & (F.col("year_to_date_sales") >= F.col("sales_quota")), F.lit(False))
    first = reached & (F.count(F.when(reached, 1)).over(so_far) == 1)
    return yearly.select(
        "sales_person_id",
        "sales_year",
        "sales_month",
        "total_sales",
        (F.col("total_sales").cast("double") * F.col("commission_pct")).alias("commission"),
        "year_to_date_sales",
        F.when(first, F.col("bonus")).otherwise(F.lit(0)).cast(MONEY).alias("bonus_due"),
    )
