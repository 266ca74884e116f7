"""Exact counts of active customers over any run of months, from one small set of bitmaps for each month.

A bitmap holds one bit for each of 32,768 customer ids. Bitmaps of several months, or of several loads of one month, are
joined by "or", which counts nobody twice: orders need to be read only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_number(moment: Column) -> Column:
    """Calendar months since year 0."""
    return F.year(moment) * 12 + F.month(moment) - 1


def month_bitmaps(orders: DataFrame) -> DataFrame:
    """``month_no``, ``bucket`` and ``customers``, the bitmap of that bucket's customers who ordered in the month."""
    customer = F.col("customer_id")
    return (
        orders.filter("customer_id is not null and order_date is not null")
        .groupBy(month_number(F.col("order_date")).alias("month_no"), F.bitmap_bucket_number(customer).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(customer)).alias("customers"))
    )


def rolling_active_customers(bitmaps: DataFrame, months: int = 12) -> DataFrame:
    """For every month from the first to the last, how many customers ordered in the ``months`` months that end with it."""
    ends = F.sequence("month_no", F.col("month_no") + (months - 1))
    counted = (
        bitmaps.select(F.explode(ends).alias("month_no"), "bucket", "customers")
        .groupBy("month_no", "bucket")
        .agg(F.bitmap_count(F.bitmap_or_agg("customers")).alias("active"))
        .groupBy("month_no")
        .agg(F.sum("active").alias("active_customers"))
    )
    span = bitmaps.agg(F.min("month_no").alias("first"), F.max("month_no").alias("last")).filter("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("month_no"))
    return calendar.join(counted, "month_no", "left").select(
        F.floor(F.col("month_no") / 12).cast("int").alias("sales_year"),
        (F.col("month_no") % 12 + 1).cast("int").alias("sales_month"),
        F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
    )
