"""Approximate aggregates for very large histories: distinct counts, quantiles and heavy hitters.

All three use Spark's mergeable aggregate states (HyperLogLog++ and the Greenwald-Khanna quantile summary), which
are combined map-side, so each group costs a small fixed-size state rather than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import MONEY


def approx_unique_customers_monthly(headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++, relative standard deviation ``rsd``).

    Repeated deliveries cannot change a distinct count, so the raw table can be used without de-duplication.
    """
    return headers.groupBy(
        F.year("order_date").cast("int").alias("sales_year"), F.month("order_date").cast("int").alias("sales_month")
    ).agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"))


def order_value_quantiles(headers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact order count and approximate median, 90th and 99th percentile of order value per year.

    ``percentile_approx`` with ``accuracy`` a keeps the rank error within n / a.
    """
    q = F.percentile_approx("total_due", [0.5, 0.9, 0.99], accuracy)
    return (
        headers.groupBy(F.year("order_date").cast("int").alias("sales_year"))
        .agg(F.count(F.lit(1)).alias("order_count"), q.alias("__q"))
        .select(
            "sales_year",
            "order_count",
            F.col("__q")[0].cast(MONEY).alias("p50"),
            F.col("__q")[1].cast(MONEY).alias("p90"),
            F.col("__q")[2].cast(MONEY).alias("p99"),
        )
    )


def request_latency_percentiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact request count and approximate median, 95th and 99th percentile of elapsed time per command."""
    q = F.percentile_approx("elapsed_us", [0.5, 0.95, 0.99], accuracy)
    return (
        requests.groupBy("command")
        .agg(F.count(F.lit(1)).alias("request_count"), q.alias("__q"))
        .select(
            "command",
            "request_count",
            F.col("__q")[0].cast("long").alias("p50"),
            F.col("__q")[1].cast("long").alias("p95"),
            F.col("__q")[2].cast("long").alias("p99"),
        )
    )


def product_line_counts(lines: DataFrame) -> DataFrame:
    """Lines per product, reduced map-side before the shuffle (a product with a large share of lines is combined
    in each task first)."""
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))


def heavy_hitters(counts: DataFrame, total: int, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all ``total`` lines.

    ``counts`` comes from :func:`product_line_counts`; its counts are exact, which satisfies any approximate
    reporting bound. ``total`` is the number of lines (one scalar).
    """
    threshold = share * total
    return counts.filter(F.col("lines") >= F.lit(threshold)).select(
        "product_id", F.col("lines").cast("long").alias("approx_lines")
    )
