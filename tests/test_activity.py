"""Rolling counts of active customers, in one run and in several."""

from __future__ import annotations

from ledgerlake.operators.activity import month_bitmaps, rolling_active_customers
from ledgerlake.sources.schemas import ORDER_HEADER
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import activity
from tests.oracle_support import compare
from tests.rows import frame, ts


def test_counts_equal_the_statement_over_stored_orders(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        compare(activity.rolling_active_customers(spark, folder), folder, activity.ROLLING_ACTIVE_CUSTOMERS_SQL)


def test_a_customer_counts_once_and_empty_months_are_listed(spark):
    bought = [(1, "2023-01-31"), (1, "2023-02-01"), (2**40, "2023-02-01"), (40_000, "2024-12-01"), (None, "2024-12-01")]
    orders = frame(spark, ORDER_HEADER, [{"customer_id": c, "order_date": ts(day)} for c, day in bought])
    got = {(r.sales_year, r.sales_month): r.active_customers for r in rolling_active_customers(month_bitmaps(orders)).collect()}
    assert len(got) == 24 and got[2023, 1] == 1 and got[2023, 2] == got[2023, 12] == got[2024, 1] == 2
    assert got[2024, 2] == got[2024, 11] == 0 and got[2024, 12] == 1
    assert rolling_active_customers(month_bitmaps(orders.limit(0))).collect() == []


def test_later_runs_read_only_new_orders(spark, sf0001, tmp_path):
    source, store = str(tmp_path / "in"), str(tmp_path / "store")
    parts = read_table(spark, sf0001, "order_header").randomSplit([1.0, 1.0, 1.0], 3)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{source}/order_header.parquet")
        result = activity.rolling_active_customers(spark, source, store)
    whole = activity.rolling_active_customers(spark, sf0001)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, whole.collect()))
    batches = sorted(p.name for p in (tmp_path / "store" / "months").iterdir() if p.name.startswith("batch_id"))
    assert batches == ["batch_id=0", "batch_id=1", "batch_id=2"]
    # Nothing new: nothing is read.
    activity.add_new_orders(spark, source, store)
    assert len(list((tmp_path / "store" / "months").glob("batch_id=*"))) == 3
