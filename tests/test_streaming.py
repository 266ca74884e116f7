"""Streaming jobs: final output equals the batch jobs, also across a restart with repeats in later batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import changes, governance
from ledgerlake.plans import backups, changes as change_jobs
from ledgerlake.sources.tables import read_clean, read_table
from ledgerlake.streaming import jobs as streams


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_audit_stream_survives_restart_and_repeats(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "change_feed")
    first, second, third = feed.randomSplit([1.0, 1.0, 1.0], seed=11)
    source = str(tmp_path / "data")
    target = str(tmp_path / "out")
    table = f"{source}/change_feed.parquet"
    first.coalesce(2).write.mode("append").parquet(table)
    second.coalesce(2).write.mode("append").parquet(table)
    for q in streams.start_audit_stream(spark, source, target, files_per_batch=1, recipients="ops@example.com"):
        q.awaitTermination()
    # After the restart: new rows plus deliveries repeated from the first part.
    third.unionByName(first.limit(50)).coalesce(2).write.mode("append").parquet(table)
    for q in streams.start_audit_stream(spark, source, target, files_per_batch=1, recipients="ops@example.com"):
        q.awaitTermination()

    clean = feed.dropDuplicates(["seq"])
    audit = spark.read.parquet(f"{target}/audit").drop("batch_id")
    assert audit.count() == audit.select("seq").distinct().count()
    assert _rows(audit, changes.AUDIT_COLUMNS) == _rows(changes.all_audit_rows(clean), changes.AUDIT_COLUMNS)
    outbox = streams.current_outbox(spark, target)
    want = changes.alert_outbox(clean, "ops@example.com")
    cols = want.columns
    assert _rows(outbox, cols) == _rows(want, cols)


def test_maintained_tables_survive_restarts_and_failed_batches(spark, sf001, tmp_path):
    source, target = str(tmp_path / "data"), str(tmp_path / "out")
    read_table(spark, sf001, "customer_account").write.parquet(f"{source}/customer_account.parquet")
    for part in read_table(spark, sf001, "change_feed").randomSplit([1.0, 1.0, 1.0], seed=5):
        part.coalesce(1).write.mode("append").parquet(f"{source}/change_feed.parquet")
        for q in streams.start_customer_mirror_stream(spark, source, target):
            q.awaitTermination()
    # A batch that failed while it wrote leaves a version without a success mark.
    newest = max((tmp_path / "out" / "customer_copy").glob("version=*"), key=lambda p: int(p.name.split("=")[1]))
    unfinished = newest.with_name("version=99") / "bucket=0"
    unfinished.mkdir(parents=True)
    mirror, merged = streams.current_mirror(spark, target), backups.apply_customer_changes(spark, sf001)
    assert _rows(mirror, merged.columns) == _rows(merged)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_streams_equal_batch_results(spark, data_root, folder_name):
    sf001 = os.path.join(data_root, folder_name)
    clean_feed = read_clean(spark, sf001, "change_feed")
    assert _rows(streams.price_alert_stream(spark, sf001)) == _rows(changes.price_change_alerts(clean_feed))

    orders = read_clean(spark, sf001, "order_header")
    ingested = streams.order_ingest_stream(spark, sf001)
    assert _rows(ingested) == _rows(orders.select(*ingested.columns))

    monthly = streams.monthly_sales_stream(spark, sf001)
    want = orders.groupBy(
        F.year("order_date").cast("int").alias("sales_year"), F.month("order_date").cast("int").alias("sales_month")
    ).agg(F.count(F.lit(1)).alias("total_orders"), F.sum("total_due").cast("decimal(29,4)").alias("total_revenue"))
    assert _rows(monthly, want.columns) == _rows(want)

    log = read_table(spark, sf001, "request_log")
    assert _rows(streams.slow_request_stream(spark, sf001)) == _rows(governance.long_running_requests(log, 30))
    review = governance.access_review(log, read_table(spark, sf001, "role_entitlement")).filter(~F.col("covered"))
    violations = streams.access_violation_stream(spark, sf001)
    assert _rows(violations, review.columns) == _rows(review)

    mirror = streams.customer_mirror_stream(spark, sf001)
    merged = backups.apply_customer_changes(spark, sf001)
    assert _rows(mirror, merged.columns) == _rows(merged)

    audit = streams.audit_stream(spark, sf001)
    batch = change_jobs.customer_audit_trail(spark, sf001).unionByName(change_jobs.product_audit_trail(spark, sf001))
    assert _rows(audit) == _rows(batch.select(*audit.columns))
