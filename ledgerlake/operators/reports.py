"""Sales reports over order headers, order lines, customers, people, products and sales staff.

Every report takes DataFrames and returns a lazy DataFrame. Inputs are expected with repeated deliveries already
removed (``sources.tables.read_clean``), except order lines, whose repeats are removed after joining them to their orders. Aggregation happens before joins to dimension tables wherever the result
allows, so the wide fact tables are shuffled once, on their own key, and dimensions join the small aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import (
    TOTAL,
    month_boundaries,
    month_name,
    months_before,
    money_div,
    parse_ts,
    ts_lit,
    within,
)
from ledgerlake.operators.sequence import rank_descending
from ledgerlake.sources.tables import lines_of


def lines_per_order(lines: DataFrame) -> DataFrame:
    """Per order: number of lines and units. Partial aggregation runs before the shuffle on the order key."""
    return lines.groupBy("sales_order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("order_qty").alias("units"),
    )


def monthly_sales(
    headers: DataFrame,
    lines: DataFrame,
    lower: dt.datetime,
    upper: dt.datetime,
    grain: str = "line",
) -> DataFrame:
    """Monthly totals of orders in ``[lower, upper)`` that have lines.

    ``grain="line"`` repeats each header amount once per line, as a header-to-line join does; the mean divides by
    joined rows. ``grain="order"`` counts each order once. Either way the lines are first reduced to one row per
    order, so the join never multiplies rows.
    """
    if grain not in ("line", "order"):
        raise ValueError("grain must be 'line' or 'order'")
    orders = headers.filter(within(F.col("order_date"), lower, upper)).select(
        "sales_order_id", "customer_id", "order_date", "sub_total", "tax_amt", "freight", "total_due"
    )
    joined = orders.join(lines_per_order(lines_of(orders, lines)), "sales_order_id", "inner")
    weight = F.col("line_count") if grain == "line" else F.lit(1)

    def weighted(c: str) -> F.Column:
        return F.sum(F.col(c) * weight)

    # ``joined`` holds one row per order, so counting rows counts distinct orders.
    grouped = joined.groupBy(
        F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month")
    ).agg(
        F.min("order_date").alias("_any_date"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        weighted("sub_total").alias("total_sub_total"),
        weighted("tax_amt").alias("total_tax"),
        weighted("freight").alias("total_freight"),
        weighted("total_due").alias("total_revenue"),
        F.sum(weight).alias("_rows"),
        F.sum("units").alias("total_units_sold"),
    )
    return grouped.select(
        F.col("sales_year").cast("int"),
        F.col("sales_month").cast("int"),
        month_name(F.col("_any_date")).alias("month_name"),
        "total_orders",
        "unique_customers",
        F.col("total_sub_total").cast(TOTAL),
        F.col("total_tax").cast(TOTAL),
        F.col("total_freight").cast(TOTAL),
        F.col("total_revenue").cast(TOTAL),
        money_div(F.col("total_revenue"), F.col("_rows")).alias("avg_order_value"),
        F.col("total_units_sold").cast("long"),
    ).orderBy("sales_year", "sales_month")


def top_products(
    headers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    lower: dt.datetime,
    upper: dt.datetime,
    n: int = 10,
) -> DataFrame:
    """The ``n`` products with the most units sold in the period; ties go to the lower product id."""
    period_orders = headers.filter(within(F.col("order_date"), lower, upper)).select("sales_order_id")
    sold = (
        lines_of(period_orders, lines)
        .groupBy("product_id")
        .agg(
            F.sum("order_qty").alias("total_units_sold"),
            F.sum("line_total").alias("total_revenue"),
            F.sum("unit_price").alias("_price_sum"),
            F.count(F.lit(1)).alias("_lines"),
            F.count_distinct("sales_order_id").alias("times_ordered"),
        )
    )
    ranked = sold.join(
        products.select("product_id", "name", "category_name", "subcategory_name", "list_price"),
        "product_id",
        "inner",
    )
    return ranked.select(
        "product_id",
        F.col("name").alias("product_name"),
        F.col("category_name").alias("category"),
        F.col("subcategory_name").alias("sub_category"),
        F.col("total_units_sold").cast("long"),
        F.col("total_revenue").cast(TOTAL),
        money_div(F.col("_price_sum"), F.col("_lines")).alias("avg_selling_price"),
        "list_price",
        "times_ordered",
    ).orderBy(F.desc("total_units_sold"), F.asc("product_id")).limit(n)


def sales_rep_performance(
    headers: DataFrame,
    sales_people: DataFrame,
    people: DataFrame,
    lower: dt.datetime,
    upper: dt.datetime,
) -> DataFrame:
    """Every rep with a person row: orders, customers, sales and quota attainment in the period, ranked by sales.

    The period is applied before the outer join, so reps who sold nothing keep a row with zeros.
    """
    per_rep = (
        headers.filter(within(F.col("order_date"), lower, upper) & F.col("sales_person_id").isNotNull())
        .groupBy(F.col("sales_person_id").alias("business_entity_id"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum("total_due").alias("total_sales"),
        )
    )
    reps = sales_people.join(
        people.select("business_entity_id", "first_name", "last_name"), "business_entity_id", "inner"
    ).join(per_rep, "business_entity_id", "left")
    total_sales = F.coalesce(F.col("total_sales"), F.lit(0)).cast(TOTAL)
    total_orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("long")
    quota = F.col("sales_quota")
    attainment = F.when(
        quota.isNotNull() & (quota != 0),
        (money_div(total_sales, quota) * F.lit(100)).try_cast("decimal(10,2)"),
    )
    shaped = reps.select(
        F.col("business_entity_id").alias("sales_person_id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "job_title",
        F.col("territory_name").alias("sales_territory"),
        total_orders.alias("total_orders"),
        F.coalesce(F.col("unique_customers"), F.lit(0)).cast("long").alias("unique_customers"),
        total_sales.alias("total_sales"),
        F.coalesce(money_div(total_sales, total_orders), F.lit(0)).cast("decimal(19,4)").alias("avg_order_value"),
        quota.alias("sales_quota"),
        attainment.alias("quota_attainment_pct"),
    )
    # The rank runs over one row per rep, range-partitioned so that no task holds every rep.
    return rank_descending(shaped, "total_sales", "sales_rank").orderBy(F.desc("total_sales"), "sales_person_id")


def orders_in_range(
    headers: DataFrame,
    accounts: DataFrame,
    people: DataFrame,
    lower: dt.datetime,
    upper: dt.datetime,
    ordered: bool = False,
) -> DataFrame:
    """Orders in ``[lower, upper)`` with the buying person's account number and name; others are dropped.

    ``ordered=True`` sorts by total, largest first, for display. Row-level reports can be as large as their input,
    so the global sort is left out unless asked for.
    """
    orders = headers.filter(within(F.col("order_date"), lower, upper)).select(
        "sales_order_id", "order_date", "total_due", "customer_id"
    )
    buyers = accounts.filter(F.col("person_id").isNotNull()).select("customer_id", "person_id", "account_number")
    names = people.select(F.col("business_entity_id").alias("person_id"), "first_name", "last_name")
    out = (
        orders.join(buyers, "customer_id", "inner")
        .join(names, "person_id", "inner")
        .select("sales_order_id", "order_date", "total_due", "account_number", "first_name", "last_name")
    )
    return out.orderBy(F.desc("total_due"), "sales_order_id") if ordered else out


def product_search(
    products: DataFrame, prefix: str, floor: float | int | str, case_sensitive: bool = False, ordered: bool = False
) -> DataFrame:
    """Products whose stored name begins with ``prefix`` and whose list price is above ``floor``.

    Case is ignored by default. With ``case_sensitive=True`` the prefix test is a plain ``LIKE 'p%'`` that the
    Parquet reader can use to skip row groups; the case-blind form is evaluated after the scan. ``ordered=True``
    sorts by price, highest first.
    """
    name = F.col("name")
    if case_sensitive:
        match = name.startswith(prefix)
    else:
        match = F.lower(F.substring(name, 1, len(prefix))) == F.lit(prefix.lower())
    out = products.filter((F.col("list_price") > F.lit(floor).cast("decimal(19,4)")) & match).select(
        "product_id", "name", "list_price", "standard_cost", "subcategory_name", "category_name"
    )
    return out.orderBy(F.desc("list_price"), "product_id") if ordered else out


def rep_revenue_since(
    headers: DataFrame, sales_people: DataFrame, people: DataFrame, since: dt.datetime
) -> DataFrame:
    """Reps with orders since ``since``: quota, year-to-date figures, order count and revenue."""
    per_rep = (
        headers.filter((F.col("order_date") >= ts_lit(since)) & F.col("sales_person_id").isNotNull())
        .groupBy(F.col("sales_person_id").alias("business_entity_id"))
        .agg(
            F.count_distinct("sales_order_id").alias("total_orders"),
            F.sum("total_due").cast(TOTAL).alias("total_revenue"),
        )
    )
    return (
        per_rep.join(
            sales_people.select("business_entity_id", "sales_quota", "sales_ytd", "sales_last_year"),
            "business_entity_id",
            "inner",
        )
        .join(people.select("business_entity_id", "first_name", "last_name"), "business_entity_id", "inner")
        .select(
            "business_entity_id",
            "first_name",
            "last_name",
            "sales_quota",
            "sales_ytd",
            "sales_last_year",
            "total_orders",
            "total_revenue",
        )
        .orderBy(F.desc("total_revenue"), "business_entity_id")
    )


def repeat_customers(
    headers: DataFrame, accounts: DataFrame, people: DataFrame, min_orders: int = 3, ordered: bool = False
) -> DataFrame:
    """Customers with a person and at least ``min_orders`` orders (more than two by default); ``ordered=True``
    sorts by spend, highest first."""
    per_customer = (
        headers.groupBy("customer_id")
        .agg(
            F.count_distinct("sales_order_id").alias("number_of_orders"),
            F.sum("total_due").cast(TOTAL).alias("total_spent"),
            F.max("order_date").alias("last_order_date"),
        )
        .filter(F.col("number_of_orders") >= min_orders)
    )
    out = (
        per_customer.join(
            accounts.filter(F.col("person_id").isNotNull()).select("customer_id", "person_id"), "customer_id"
        )
        .join(people.select(F.col("business_entity_id").alias("person_id"), "first_name", "last_name"), "person_id")
        .select("customer_id", "first_name", "last_name", "number_of_orders", "total_spent", "last_order_date")
    )
    return out.orderBy(F.desc("total_spent"), "customer_id") if ordered else out


def last_orders(headers: DataFrame) -> DataFrame:
    """Latest order date per customer id."""
    return headers.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))


def inactivity_cutoff(as_of: str | dt.datetime, months: int) -> dt.datetime:
    if months is None or months < 1:
        raise ValueError("months inactive must be at least 1")
    return months_before(as_of, months)


def inactive_accounts(accounts: DataFrame, headers: DataFrame, as_of: str | dt.datetime, months: int) -> DataFrame:
    """Accounts whose latest order is strictly before ``as_of`` minus ``months``, or that never ordered.

    Returns every account column plus ``last_order_date``.
    """
    cutoff = inactivity_cutoff(as_of, months)
    return accounts.join(last_orders(headers), "customer_id", "left").filter(
        F.col("last_order_date").isNull() | (F.col("last_order_date") < ts_lit(cutoff))
    )


def inactive_customers(
    accounts: DataFrame,
    headers: DataFrame,
    people: DataFrame,
    as_of: str | dt.datetime,
    months: int,
    ordered: bool = False,
) -> DataFrame:
    """Preview of inactive customers with a note on how many month boundaries ago they last ordered;
    ``ordered=True`` sorts by last order, never-ordered customers first."""
    moment = parse_ts(as_of)
    inactive = inactive_accounts(accounts, headers, moment, months)
    names = people.select(F.col("business_entity_id").alias("person_id"), "first_name", "last_name")
    note = F.when(F.col("last_order_date").isNull(), F.lit("Never ordered")).otherwise(
        F.concat(month_boundaries(F.col("last_order_date"), ts_lit(moment)).cast("string"), F.lit(" months ago"))
    )
    out = inactive.join(names, "person_id", "left").select(
        "customer_id", "first_name", "last_name", "last_order_date", note.alias("inactivity_note")
    )
    return out.orderBy(F.asc_nulls_first("last_order_date"), "customer_id") if ordered else out


def customer_profiles(accounts: DataFrame, people: DataFrame) -> DataFrame:
    """Individual customers with the name, email, phone and address of their person, all as stored."""
    contacts = people.filter(
        F.col("email_address").isNotNull() & F.col("phone_number").isNotNull() & F.col("address_line1").isNotNull()
    ).select(
        F.col("business_entity_id").alias("person_id"),
        "first_name",
        "last_name",
        F.col("email_address").alias("email"),
        F.col("phone_number").alias("phone"),
        "address_line1",
        "city",
        "postal_code",
    )
    return accounts.filter(F.col("person_id").isNotNull()).join(contacts, "person_id", "inner").select(
        "customer_id", "first_name", "last_name", "email", "phone", "address_line1", "city", "postal_code"
    )
