"""Jobs without a DuckDB statement, checked against plain-Python versions over the collected test tables."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from ledgerlake.plans import analytics, governance, management, upkeep
from ledgerlake.sources.tables import read_table


def _slice(text: str, start: int, end: int) -> str:
    units = text.encode("utf-16-le")
    stop = len(units) if end == -1 else end
    first = start // 2
    count = max(int((stop - start) / 2) + 1, 0)
    part = units[first * 2 : first * 2 + count * 2]
    return part.decode("utf-16-le", errors="replace")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_long_running_requests_by_hand(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    rows = read_table(spark, folder, "request_log").collect()
    want = {}
    for r in rows:
        if r.is_user_process and r.statement_text is not None and Decimal(r.elapsed_us) / Decimal(1000000) > 30:
            want[r.request_id] = (
                Decimal(r.cpu_us) / Decimal(1000000),
                Decimal(r.elapsed_us) / Decimal(1000000),
                _slice(r.statement_text, r.start_offset, r.end_offset),
                r.query_plan,
            )
    got = {
        r.request_id: (r.cpu_seconds, r.elapsed_seconds, r.query_text, r.execution_plan)
        for r in governance.long_running_requests(spark, folder).collect()
    }
    assert got == want


def test_latency_percentiles_meet_the_rank_bound(spark, sf001):
    values = {}
    for r in read_table(spark, sf001, "request_log").select("command", "elapsed_us").collect():
        values.setdefault(r.command, []).append(r.elapsed_us)
    got = {r.command: r for r in analytics.request_latency_percentiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for command, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[command].request_count == n
        for q, v in ((0.5, got[command].p50), (0.95, got[command].p95), (0.99, got[command].p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_table_peek_returns_distinct_stored_rows(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        stored = {tuple(r) for r in read_table(spark, folder, "product").collect()}
        peek = [tuple(r) for r in management.table_peek(spark, folder).collect()]
        assert len(peek) == min(5, len(stored)) and len(set(peek)) == len(peek) and set(peek) <= stored


def test_size_report_counts_every_row(spark, sf001):
    report = upkeep.table_size_report(spark, sf001).collect()
    totals = {r.table_name: r.row_count for r in report if r.file_path is None}
    for name, rows in totals.items():
        assert rows == read_table(spark, sf001, name).count()
    per_file = {}
    for r in report:
        if r.file_path is not None:
            per_file[r.table_name] = per_file.get(r.table_name, 0) + r.row_count
    assert per_file == totals


def test_weekly_maintenance_reports_integrity_and_logs_steps(spark, sf001, tmp_path):
    out = str(tmp_path / "weekly")
    findings = sorted(map(tuple, upkeep.weekly_maintenance(spark, sf001, out_dir=out).collect()))
    assert findings == sorted(map(tuple, upkeep.integrity_check(spark, sf001).collect()))
    run = [d for d in os.listdir(out) if d.startswith("run-")][0]
    import json

    with open(os.path.join(out, run, "_steps.json")) as fh:
        steps = json.load(fh)
    assert [s["step"] for s in steps][0] == "integrity_check" and steps[-1]["step"] == "full_snapshot"
    assert steps[-1]["outcome"] == "done"
    snap = spark.read.parquet(os.path.join(out, run, "snapshot", "order_detail"))
    assert snap.count() == read_table(spark, sf001, "order_detail").count()


def test_sales_by_territory_month_by_hand(spark, odd_dir):
    orders = {r.sales_order_id: r for r in read_table(spark, odd_dir, "order_header").collect()}
    want = {}
    for r in orders.values():
        key = (r.territory_id, r.order_date.year, r.order_date.month)
        n, customers, total = want.get(key, (0, set(), Decimal(0)))
        want[key] = (n + 1, customers | {r.customer_id}, total + r.total_due)
    got = {
        (r.territory_id, r.sales_year, r.sales_month): (r.total_orders, r.unique_customers, r.total_revenue)
        for r in analytics.sales_by_territory_month(spark, odd_dir).collect()
    }
    assert got == {k: (n, len(c), t) for k, (n, c, t) in want.items()}
