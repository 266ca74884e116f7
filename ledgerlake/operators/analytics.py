"""Sales analytics beyond the fixed reports: territories, categories, customer lifecycles, rankings and baskets.

Inputs are expected with repeated deliveries removed. Aggregations reduce fact rows map-side before any shuffle;
rankings over groups that can be large (all products of a category) run in two stages over a salted group key,
so no group has to fit in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import TOTAL, money_div, ts_lit, within
from ledgerlake.operators.sequence import rank_descending
from ledgerlake.sources.tables import deal_lines, ensure_checkpoint_dir, lines_of

# Join keys over which the lines of one product are spread.
PRODUCT_PARTS = 32
# Products of one order that one task pairs with as many others.
PAIRED_PRODUCTS = 256


def _year_month(col: str = "order_date") -> list[Column]:
    return [F.year(col).cast("int").alias("sales_year"), F.month(col).cast("int").alias("sales_month")]


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str,
    salt_from: str,
    salt_buckets: int = 256,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a strict order), numbered 1..k in ``rank_col``.

    Stage one keeps the top ``k`` within each (group, salt) sub-group, salted by a hash of ``salt_from``; stage two
    ranks the at most ``k * salt_buckets`` survivors per group. The result equals a plain per-group window.
    """
    group = list(group)
    salt = F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salt_buckets))
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    survivors = (
        df.withColumn("__salt", salt)
        .withColumn("__r", F.row_number().over(w1))
        .filter(F.col("__r") <= k)
        .drop("__salt", "__r")
    )
    w2 = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(w2).cast("int")).filter(F.col(rank_col) <= k)


def sales_by_territory_month(headers: DataFrame) -> DataFrame:
    return headers.groupBy(F.col("territory_id"), *_year_month()).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("total_due").cast(TOTAL).alias("total_revenue"),
    )


def category_sales_month(headers: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, orders and line revenue per category and order month; unknown or uncategorised products form the
    NULL category.

    The lines of one product are spread over ``PRODUCT_PARTS`` join keys, since a best-seller can hold a tenth of all.
    """
    dated = (
        deal_lines(lines.select("sales_order_id", "sales_order_detail_id", "product_id", "order_qty", "line_total"))
        .join(headers.select("sales_order_id", "order_date"), "sales_order_id", "inner")
        .dropDuplicates(["sales_order_id", "sales_order_detail_id"])
        .withColumn("__part", F.pmod(F.col("sales_order_detail_id"), F.lit(PRODUCT_PARTS)).cast("int"))
    )
    parts = F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_PARTS - 1))).alias("__part")
    categorised = dated.join(products.select("product_id", "category_name", parts), ["product_id", "__part"], "left")
    return categorised.groupBy("category_name", *_year_month()).agg(
        F.sum("order_qty").cast("long").alias("units"),
        F.sum("line_total").cast(TOTAL).alias("revenue"),
        F.count_distinct("sales_order_id").alias("orders"),
    )


def customer_lifetime(accounts: DataFrame, headers: DataFrame) -> DataFrame:
    """Per account, including those that never ordered: orders, spend, first and last order and mean order."""
    per_customer = headers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_due").alias("__spent"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    joined = accounts.select("customer_id").join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
        F.coalesce(F.col("__spent"), F.lit(0)).cast(TOTAL).alias("total_spent"),
        "first_order_date",
        "last_order_date",
        money_div(F.col("__spent"), F.col("order_count")).alias("avg_order_value"),
    )


def _customer_months(headers: DataFrame) -> DataFrame:
    """Distinct (customer, month start) pairs with an order."""
    return headers.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()


def _active_with_first(headers: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with the customer's first month.

    The first month is a window over a customer's distinct months, which number at most the calendar months
    covered, so even the busiest account gives a small window and the orders are read once.
    """
    months = _customer_months(headers)
    return months.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))


def new_vs_returning(headers: DataFrame) -> DataFrame:
    """Per month: buying customers, those ordering for the first time ever, and those coming back."""
    active = _active_with_first(headers)
    per_month = active.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(F.col("month") == F.col("first_month"), F.lit(1))).alias("new_customers"),
    )
    return per_month.select(
        F.year("month").cast("int").alias("sales_year"),
        F.month("month").cast("int").alias("sales_month"),
        "active_customers",
        "new_customers",
        (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
    )


def cohort_retention(headers: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, with how many order in each later month."""
    active = _active_with_first(headers)
    offset = (F.year("month") - F.year("first_month")) * 12 + (F.month("month") - F.month("first_month"))
    counts = active.groupBy(F.col("first_month").alias("cohort_month"), offset.cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Every cohort member orders in its first month, so the cohort size is the offset-0 count; a window over a
    # cohort's offsets (at most one row per calendar month) spreads it without a second pass.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "month_offset", "active_customers", size.alias("cohort_size"))


def rep_monthly_leaderboard(headers: DataFrame) -> DataFrame:
    """Reps ranked by sales within each month; ties share a rank and leave a gap.

    Ranks come from the range-partitioned ranking helper, so a month with very many reps is split over tasks.
    """
    per_rep = (
        headers.filter(F.col("sales_person_id").isNotNull())
        .groupBy(*_year_month(), "sales_person_id")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_due").cast(TOTAL).alias("total_sales"))
    )
    return rank_descending(per_rep, "total_sales", "sales_rank", keys=["sales_year", "sales_month"])


def _period_lines(headers: DataFrame, lines: DataFrame, lower: dt.datetime, upper: dt.datetime) -> DataFrame:
    return lines_of(headers.filter(within(F.col("order_date"), lower, upper)), lines)


def top_products_per_category(
    headers: DataFrame, lines: DataFrame, products: DataFrame, lower: dt.datetime, upper: dt.datetime, k: int = 3
) -> DataFrame:
    sold = (
        _period_lines(headers, lines, lower, upper)
        .groupBy("product_id")
        .agg(F.sum("order_qty").cast("long").alias("total_units_sold"), F.sum("line_total").cast(TOTAL).alias("total_revenue"))
    )
    categorised = sold.join(
        products.filter(F.col("category_name").isNotNull()).select("product_id", "category_name"), "product_id"
    )
    top = top_k_per_group(
        categorised,
        ["category_name"],
        [F.desc("total_units_sold"), F.asc("product_id")],
        k,
        "product_rank",
        salt_from="product_id",
    )
    return top.select("category_name", "product_rank", "product_id", "total_units_sold", "total_revenue")


def product_pairs(
    headers: DataFrame, lines: DataFrame, lower: dt.datetime, upper: dt.datetime, min_orders: int = 5
) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders of the period.

    A pair can only reach the threshold if each of its products does, so products below it are removed before
    the order-level self-join (the a-priori rule); the self-join then only forms pairs of frequent products, with
    ``product_a < product_b``.
    """
    ensure_checkpoint_dir(headers.sparkSession)
    # The baskets feed both the support counts and the pairing; materialised once, the lines are read once.
    baskets = (
        _period_lines(headers, lines, lower, upper).select("sales_order_id", "product_id").distinct()
    ).checkpoint(eager=True)
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders_with"))
    frequent = support.filter(F.col("orders_with") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    # An order with very many products is dealt into parts, and each pair of parts meets in a task of its own.
    parts = kept.groupBy("sales_order_id").agg(F.ceil(F.count("*") / PAIRED_PRODUCTS).cast("int").alias("parts"))
    dealt = kept.join(parts, "sales_order_id").select(
        "sales_order_id",
        "product_id",
        F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"),
    )
    a = dealt.select("sales_order_id", F.col("own").alias("part_a"), F.col("other").alias("part_b"), F.col("product_id").alias("product_a"))
    b = dealt.select("sales_order_id", F.col("other").alias("part_a"), F.col("own").alias("part_b"), F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, ["sales_order_id", "part_a", "part_b"])
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .filter(F.col("orders_together") >= min_orders)
    )
    sa = frequent.select(F.col("product_id").alias("product_a"), F.col("orders_with").alias("orders_with_a"))
    sb = frequent.select(F.col("product_id").alias("product_b"), F.col("orders_with").alias("orders_with_b"))
    return pairs.join(sa, "product_a").join(sb, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_with_a", "orders_with_b"
    )


def product_margins(
    headers: DataFrame, lines: DataFrame, products: DataFrame, lower: dt.datetime, upper: dt.datetime
) -> DataFrame:
    """Units, revenue, cost at the current standard cost, margin and margin ratio per product sold."""
    sold = (
        _period_lines(headers, lines, lower, upper)
        .groupBy("product_id")
        .agg(F.sum("order_qty").cast("long").alias("units"), F.sum("line_total").cast(TOTAL).alias("revenue"))
    )
    priced = sold.join(products.select("product_id", "standard_cost"), "product_id", "inner")
    cost = (F.col("units").cast("decimal(20,0)") * F.col("standard_cost")).cast("decimal(38,4)")
    margin = (F.col("revenue") - cost).cast("decimal(38,4)")
    return priced.select(
        "product_id",
        "units",
        "revenue",
        cost.alias("cost"),
        margin.alias("margin"),
        F.when(F.col("revenue") != 0, money_div(margin, F.col("revenue"))).alias("margin_ratio"),
    )


def late_orders(headers: DataFrame, days: int = 7) -> DataFrame:
    """Per order month: orders loaded more than ``days`` days after their order date, their revenue and the
    longest delay in whole days."""
    late = headers.filter(F.col("loaded_at") > F.col("order_date") + F.expr(f"INTERVAL {int(days)} DAYS"))
    delay_days = F.floor(F.expr("timestampdiff(SECOND, order_date, loaded_at)") / F.lit(86400))
    return late.groupBy(*_year_month()).agg(
        F.count(F.lit(1)).alias("late_orders"),
        F.sum("total_due").cast(TOTAL).alias("late_revenue"),
        F.max(delay_days).cast("int").alias("max_delay_days"),
    )


def monthly_order_totals(headers: DataFrame) -> DataFrame:
    """Orders and revenue per order month; the same expression serves batch tables and order streams."""
    return headers.groupBy(*_year_month()).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("total_due").cast(TOTAL).alias("total_revenue")
    )


def late_restatement(headers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Months whose order count or revenue change when orders loaded at or after ``cutoff`` are added.

    Old and new figures come from one pass with conditional aggregates.
    """
    return changed_months(restatement_figures(headers, cutoff))


def restatement_figures(headers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per order month: order count and revenue of orders loaded before ``cutoff`` (old) and of all orders (new)."""
    early = F.col("loaded_at") < ts_lit(cutoff)
    return headers.groupBy(*_year_month()).agg(
        F.count(F.when(early, F.lit(1))).alias("old_orders"),
        F.count(F.lit(1)).alias("new_orders"),
        F.coalesce(F.sum(F.when(early, F.col("total_due"))), F.lit(0)).cast(TOTAL).alias("old_revenue"),
        F.sum("total_due").cast(TOTAL).alias("new_revenue"),
    )


def changed_months(figures: DataFrame) -> DataFrame:
    """Months of :func:`restatement_figures` whose count or revenue differ between old and new."""
    return figures.filter(
        (F.col("old_orders") != F.col("new_orders")) | (F.col("old_revenue") != F.col("new_revenue"))
    )
