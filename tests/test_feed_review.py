"""Change velocity, gaps in the feed, effects of price changes, statement patterns, and how order lines move."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import feed_review, governance, reports
from ledgerlake.operators.changes import CUSTOMER_TABLE, PRODUCT_TABLE
from ledgerlake.sources.schemas import CHANGE_FEED, CUSTOMER_ACCOUNT, ORDER_DETAIL, ORDER_HEADER, PRODUCT
from ledgerlake.sources.tables import read_clean, read_table
from tests.rows import frame, money, ts


def _image(customer: int, territory: int) -> dict:
    return {"customer_id": customer, "person_id": None, "store_id": None, "territory_id": territory, "account_number": None, "modified_date": None}


def test_gaps_in_a_feed(spark):
    def change(seq, customer, before, after):
        return {"seq": seq, "table_name": CUSTOMER_TABLE, "customer_id": customer, "customer_before": before, "customer_after": after}

    feed = frame(spark, CHANGE_FEED, [
        change(1, 1, _image(1, 4), _image(1, 5)),  # continues the stored row
        change(2, None, _image(1, 6), _image(1, 7)),  # territory was 5; the key stands in the images only
        change(3, 1, _image(1, 7), None),
        change(4, 1, _image(1, 7), _image(1, 8)),  # the row was deleted
        change(5, 2, None, _image(2, 1)),  # inserted anew
        change(6, 2, None, _image(2, 2)),  # inserted while it exists
    ])
    accounts = frame(spark, CUSTOMER_ACCOUNT, [{"customer_id": 1, "territory_id": 4}])
    got = feed_review.feed_gaps(feed, accounts, frame(spark, PRODUCT, [])).orderBy("seq").collect()
    assert [(r.seq, r.record_id, r.finding, r.differing_columns) for r in got] == [
        (2, 1, "different_values", ["territory_id"]),
        (4, 1, "unexpected_before_image", []),
        (6, 2, "no_before_image", []),
    ]


def test_sales_around_a_price_change(spark):
    def price(amount):
        return {"product_id": 7, "name": "x", "list_price": money(amount), "standard_cost": None, "product_subcategory_id": None, "modified_date": None}

    feed = frame(spark, CHANGE_FEED, [
        {"seq": 1, "table_name": PRODUCT_TABLE, "changed_at": ts("2024-03-31 12:00"), "product_before": price(1), "product_after": price(2)},
        {"seq": 2, "table_name": PRODUCT_TABLE, "changed_at": ts("2024-04-30 12:00"), "product_before": price(2), "product_after": price(2)},
    ])
    moments = ["2024-03-01 12:00", "2024-03-01 11:59", "2024-03-31 12:00", "2024-04-30 11:59", "2024-04-30 12:00"]
    headers = frame(spark, ORDER_HEADER, [{"sales_order_id": i, "order_date": ts(m)} for i, m in enumerate(moments)])
    lines = [{"sales_order_id": i, "sales_order_detail_id": i, "product_id": 7, "order_qty": 10**i, "line_total": money(i)} for i in range(5)]
    got = feed_review.price_change_impact(feed, headers, frame(spark, ORDER_DETAIL, lines + lines[:3])).collect()
    assert [(r.seq, r.units_before, r.units_after, r.revenue_after, r.after_complete) for r in got] == [(1, 1, 1100, money(5), True)]


@pytest.mark.parametrize(
    "statement, pattern",
    [
        ("SELECT  *\n FROM T1 WHERE a=5 -- it's\nAND b = 'x''y'", "select * from t1 where a=? and b = ?"),
        ("/* 'a' */SELECT 1.50, N'-- no', @p1, 0x1F /* open", "select ?, n?, @p1, 0x1f"),
        ("", ""),
        ("'" + "a''" * 50_000 + "'", "?"),
    ],
)
def test_statement_patterns(spark, statement, pattern):
    df = spark.createDataFrame([(statement,)], "s string")
    assert df.select(governance.statement_pattern(F.col("s"))).first()[0] == pattern


def test_order_lines_move_once(spark, sf0001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        year = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
        headers, lines = read_clean(spark, sf0001, "order_header"), read_table(spark, sf0001, "order_detail")
        plan = reports.monthly_sales(headers, lines, *year)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "hashpartitioning(sales_order_detail_id" not in plan
    moves = [row for row in plan.splitlines() if "Exchange hashpartitioning" in row and "sales_order_id" in row]
    # One for the lines, one or two for the orders that they are joined to.
    assert len(moves) <= 3, plan
