"""Report rules on small hand-built tables (all rows here are made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import money_div, period_bounds
from ledgerlake.operators import reports
from ledgerlake.sources.schemas import (
    CUSTOMER_ACCOUNT,
    ORDER_DETAIL,
    ORDER_HEADER,
    PERSON,
    SALES_PERSON,
)
from tests.rows import frame, money, ts


def test_money_division_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("10"), Decimal("3")), (Decimal("-10"), Decimal("3")), (Decimal("1"), Decimal("0")),
         (Decimal("2.00005"), Decimal("1"))],
        "a decimal(19,5), b decimal(19,4)",
    )
    got = [r[0] for r in df.select(money_div(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("3.3333"), Decimal("-3.3333"), None, Decimal("2.0000")]


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError):
        period_bounds("2024-02-01", "2024-01-31")


def _orders(spark):
    headers = frame(
        spark,
        ORDER_HEADER,
        [
            {"sales_order_id": 1, "customer_id": 7, "order_date": ts("2024-03-10 10:00"), "sub_total": money(100),
             "tax_amt": money(0), "freight": money(0), "total_due": money(100)},
            {"sales_order_id": 2, "customer_id": 8, "order_date": ts("2024-03-31 23:59:59"), "sub_total": money(40),
             "tax_amt": money(0), "freight": money(0), "total_due": money(40)},
            # No lines: drops out of both grains.
            {"sales_order_id": 3, "customer_id": 9, "order_date": ts("2024-03-12"), "sub_total": money(500),
             "tax_amt": money(0), "freight": money(0), "total_due": money(500)},
            # The midnight after the end day is outside the period.
            {"sales_order_id": 4, "customer_id": 9, "order_date": ts("2024-04-01 00:00"), "sub_total": money(900),
             "tax_amt": money(0), "freight": money(0), "total_due": money(900)},
        ],
    )
    lines = frame(
        spark,
        ORDER_DETAIL,
        [
            {"sales_order_detail_id": 11, "sales_order_id": 1, "order_qty": 1, "product_id": 5},
            {"sales_order_detail_id": 12, "sales_order_id": 1, "order_qty": 2, "product_id": 5},
            {"sales_order_detail_id": 13, "sales_order_id": 1, "order_qty": 3, "product_id": 6},
            {"sales_order_detail_id": 21, "sales_order_id": 2, "order_qty": 4, "product_id": 6},
            {"sales_order_detail_id": 41, "sales_order_id": 4, "order_qty": 4, "product_id": 6},
        ],
    )
    return headers, lines


def test_monthly_sales_line_and_order_grain(spark):
    headers, lines = _orders(spark)
    lower, upper = period_bounds("2024-03-01", "2024-03-31")
    by_line = reports.monthly_sales(headers, lines, lower, upper, "line").collect()
    assert len(by_line) == 1
    row = by_line[0]
    assert (row.total_orders, row.total_revenue, row.avg_order_value) == (2, Decimal("340"), Decimal("85"))
    assert row.month_name == "March" and row.total_units_sold == 10
    by_order = reports.monthly_sales(headers, lines, lower, upper, "order").collect()[0]
    assert (by_order.total_orders, by_order.total_revenue, by_order.avg_order_value) == (2, Decimal("140"), Decimal("70"))


def test_rep_ranks_share_ties_and_attainment(spark):
    lower, upper = period_bounds("2024-01-01", "2024-12-31")
    headers = frame(
        spark,
        ORDER_HEADER,
        [
            {"sales_order_id": 1, "customer_id": 1, "sales_person_id": 101, "order_date": ts("2024-05-01"),
             "total_due": money(200)},
            {"sales_order_id": 2, "customer_id": 1, "sales_person_id": 102, "order_date": ts("2024-05-01"),
             "total_due": money(200)},
        ],
    )
    staff = frame(
        spark,
        SALES_PERSON,
        [
            {"business_entity_id": 101, "job_title": "Rep", "sales_quota": money(300)},
            {"business_entity_id": 102, "job_title": "Rep", "sales_quota": money(0)},
            {"business_entity_id": 103, "job_title": "Rep", "sales_quota": None},
        ],
    )
    people = frame(
        spark,
        PERSON,
        [{"business_entity_id": i, "first_name": f"F{i}", "last_name": f"L{i}"} for i in (101, 102, 103)],
    )
    rows = {r.sales_person_id: r for r in reports.sales_rep_performance(headers, staff, people, lower, upper).collect()}
    assert [rows[i].sales_rank for i in (101, 102, 103)] == [1, 1, 3]
    assert rows[101].quota_attainment_pct == Decimal("66.66")
    assert rows[102].quota_attainment_pct is None and rows[103].quota_attainment_pct is None
    assert rows[103].total_sales == 0 and rows[103].avg_order_value == 0 and rows[103].total_orders == 0
    assert rows[101].full_name == "F101 L101"


def test_inactive_cutoff_is_strict_and_never_ordered_leads(spark):
    accounts = frame(
        spark,
        CUSTOMER_ACCOUNT,
        [{"customer_id": 1, "person_id": None}, {"customer_id": 2}, {"customer_id": 3}],
    )
    headers = frame(
        spark,
        ORDER_HEADER,
        [
            {"sales_order_id": 1, "customer_id": 2, "order_date": ts("2022-07-01 00:00")},
            {"sales_order_id": 2, "customer_id": 3, "order_date": ts("2022-06-30 23:59")},
        ],
    )
    people = frame(spark, PERSON, [])
    rows = reports.inactive_customers(accounts, headers, people, "2025-07-01 00:00", 36, ordered=True).collect()
    assert [r.customer_id for r in rows] == [1, 3]
    assert rows[0].inactivity_note == "Never ordered"
    assert rows[1].inactivity_note == "37 months ago"
    with pytest.raises(ValueError):
        reports.inactive_customers(accounts, headers, people, "2025-07-01", 0)


def test_product_search_ignores_case_but_not_leading_spaces(spark):
    from ledgerlake.sources.schemas import PRODUCT

    products = frame(
        spark,
        PRODUCT,
        [
            {"product_id": 1, "name": "MOUNTAIN bike", "list_price": money(150)},
            {"product_id": 2, "name": " Mountain bike", "list_price": money(150)},
            {"product_id": 3, "name": "Mountain pump", "list_price": money(100)},
            {"product_id": 4, "name": "mountain frame", "list_price": money("100.01")},
        ],
    )
    ids = sorted(r.product_id for r in reports.product_search(products, "mountain", 100).collect())
    assert ids == [1, 4]
