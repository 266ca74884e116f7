"""Bucketed tables, and the jobs that keep orders together by rep or customer (all rows are made up for the tests)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.commission import commission_statements
from ledgerlake.plans import upkeep
from ledgerlake.plans.commissions import sales_commission_statement
from ledgerlake.plans.duplicates import merge_duplicate_customers
from ledgerlake.sources.buckets import read_bucketed, write_bucketed
from ledgerlake.sources.schemas import CUSTOMER_ACCOUNT, ORDER_HEADER, PERSON, SALES_PERSON
from ledgerlake.sources.tables import read_table
from tests.rows import frame, money, ts


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_grouping_and_joining_by_the_key_moves_nothing(spark, tmp_path):
    rows = spark.range(5000).select((F.col("id") % 70).alias("k"), F.col("id").alias("v"), F.lit("it's").alias("text"))
    for name in ("a", "it's b"):
        write_bucketed(rows, f"{tmp_path}/{name}", "k", ["v"], 8)
    left, right = (read_bucketed(spark, f"{tmp_path}/{name}") for name in ("a", "it's b"))
    sums = left.groupBy("k").agg(F.sum("v").alias("total"))
    assert "Exchange" not in plan(sums)
    assert sorted(map(tuple, sums.collect())) == [(k, sum(range(k, 5000, 70))) for k in range(70)]
    assert "Exchange" not in plan(left.hint("merge").join(right, "k"))
    # A bucket too large for one task: the same rows, dealt anew.
    spread = read_bucketed(spark, f"{tmp_path}/a", largest=10)
    assert "Exchange" in plan(spread.groupBy("k").count()) and spread.exceptAll(left).isEmpty() and spread.count() == 5000
    with pytest.raises(FileExistsError):
        write_bucketed(rows, f"{tmp_path}/a", "k", ["v"], 8)


def test_bonus_is_due_once_in_the_month_that_reaches_the_quota(spark):
    sales = [(1, "2024-01-05", 60), (1, "2024-03-01", 40), (1, "2024-04-01", 10), (1, "2025-02-01", 100), (2, "2024-01-01", 500), (3, "2024-01-01", 5), (None, "2024-01-01", 7), (9, "2024-01-01", 7)]
    orders = frame(spark, ORDER_HEADER, [{"sales_order_id": i, "sales_person_id": rep, "order_date": ts(day), "total_due": money(due)} for i, (rep, day, due) in enumerate(sales)])
    reps = [{"business_entity_id": rep, "sales_quota": quota and money(quota), "bonus": money(25), "commission_pct": 0.1} for rep, quota in ((1, 100), (2, None), (3, 0))]
    reps[2]["sales_quota"] = money(0)
    got = sorted(tuple(r) for r in commission_statements(orders, frame(spark, SALES_PERSON, reps)).collect())
    figures = [(r[0], r[1], r[2], int(r[3]), round(r[4], 6), int(r[5]), int(r[6])) for r in got]
    assert figures == [
        (1, 2024, 1, 60, 6.0, 60, 0), (1, 2024, 3, 40, 4.0, 100, 25), (1, 2024, 4, 10, 1.0, 110, 0), (1, 2025, 2, 100, 10.0, 100, 25),
        (2, 2024, 1, 500, 50.0, 500, 0), (3, 2024, 1, 5, 0.5, 5, 0),
    ]


def test_commission_reads_only_the_copy_by_rep(spark, sf001, tmp_path):
    first = sales_commission_statement(spark, sf001, copies_dir=str(tmp_path))
    assert os.listdir(tmp_path) == ["orders_by_rep_date"]
    files = {os.path.getmtime(f"{tmp_path}/orders_by_rep_date")}
    again = sales_commission_statement(spark, sf001, copies_dir=str(tmp_path))
    assert files == {os.path.getmtime(f"{tmp_path}/orders_by_rep_date")}
    assert all("/orders_by_rep_date/" in f or "/sales_person.parquet" in f for f in again.inputFiles())
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    grouped = read_bucketed(spark, f"{tmp_path}/orders_by_rep_date").groupBy("sales_person_id").agg(F.sum("total_due"))
    assert "Exchange" not in plan(grouped)


def test_copies_by_rep_hold_every_order_once(spark, sf001, tmp_path):
    upkeep.build_covering_copies(spark, sf001, copies_dir=str(tmp_path))
    parts = [spark.read.parquet(f"{tmp_path}/{name}").select("sales_order_id") for name in ("orders_by_rep_date", "orders_without_rep")]
    orders = read_table(spark, sf001, "order_header").select("sales_order_id").distinct()
    both = parts[0].unionByName(parts[1])
    assert both.count() == orders.count() and both.exceptAll(orders).isEmpty()


def _merge(spark, folder, tmp_path, name):
    found = merge_duplicate_customers(spark, folder, out_dir=f"{tmp_path}/{name}")
    (run,) = (tmp_path / name).iterdir()
    return {r.customer_id: (r.surviving_customer_id, r.orders_moved, int(r.amount_moved)) for r in found.collect()}, str(run)


def test_accounts_of_one_person_become_one(spark, tmp_path):
    people = [{"business_entity_id": i, "email_address": mail, "phone_number": phone} for i, mail, phone in ((1, "a@x.example", None), (2, "A@X.example ", "7"), (3, "c@x.example", "7"), (4, "d@x.example", None))]
    accounts = [(10, 3, None), (11, 1, None), (12, 4, None), (13, 4, None), (14, 2, 99), (15, None, 98), (16, 77, None), (17, 77, None), (18, 5, None)]
    orders = [(1, 11, 5), (2, 11, 6), (2, 11, 6), (3, 10, 1), (4, 14, 1), (5, 500, 9)]
    folder = tmp_path / "in"
    frame(spark, PERSON, people).write.parquet(f"{folder}/person.parquet")
    frame(spark, CUSTOMER_ACCOUNT, [{"customer_id": c, "person_id": p, "store_id": s} for c, p, s in accounts]).write.parquet(f"{folder}/customer_account.parquet")
    frame(spark, ORDER_HEADER, [{"sales_order_id": o, "customer_id": c, "total_due": money(t)} for o, c, t in orders]).write.parquet(f"{folder}/order_header.parquet")
    merged, run = _merge(spark, str(folder), tmp_path, "first")
    assert merged == {11: (10, 2, 11), 13: (12, 0, 0), 17: (16, 0, 0)}
    written = {r.sales_order_id: r.customer_id for r in read_bucketed(spark, f"{run}/order_header.parquet").collect()}
    assert written == {1: 10, 2: 10, 3: 10, 4: 14, 5: 500}
    # The written tables have nothing left to merge.
    frame(spark, PERSON, people).write.parquet(f"{run}/person.parquet")
    assert _merge(spark, run, tmp_path, "second")[0] == {}
