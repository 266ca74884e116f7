"""Jobs that write new table versions: their invariants on the stored test tables."""

from __future__ import annotations

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import merge, upkeep
from ledgerlake.plans import backups, management
from ledgerlake.plans import upkeep as upkeep_jobs
from ledgerlake.sources.schemas import ORDER_DETAIL, ORDER_HEADER
from ledgerlake.sources.tables import read_marker, read_table, require_columns


def _run_dir(path_of_a_table: str) -> str:
    return os.path.dirname(path_of_a_table.rstrip("/"))


def test_onboarding_accepts_nothing_more_on_its_own_output(spark, sf001, tmp_path):
    out = str(tmp_path / "onboard")
    profiles = management.onboard_customers(spark, sf001, out_dir=out)
    accepted = profiles.count()
    assert accepted > 0
    assert profiles.select("customer_id").distinct().count() == accepted
    existing_people = read_table(spark, sf001, "person").select("business_entity_id")
    assert profiles.join(existing_people, profiles.person_id == existing_people.business_entity_id).count() == 0

    run = [d for d in os.listdir(out) if d.startswith("run-")][0]
    manifest = json.loads(read_marker(spark, f"{out}/{run}/_COMMITTED"))
    # A second pass over the written tables with the same requests: every email is now in use.
    second = tmp_path / "second"
    second.mkdir()
    for name in ("customer_request", "state_province", "change_feed"):
        shutil.copy(f"{sf001}/{name}.parquet", second / f"{name}.parquet")
    for name in ("person", "customer_account"):
        spark.read.parquet(manifest["tables"][name]).write.parquet(str(second / f"{name}.parquet"))
    again = management.validate_customer_requests(spark, str(second))
    assert again.filter(F.col("status") == "accepted").count() == 0
    validated = management.validate_customer_requests(spark, sf001)
    assert validated.count() == read_table(spark, sf001, "customer_request").count()


def test_archive_then_survivors_partition_the_accounts(spark, sf001, tmp_path):
    accounts = read_table(spark, sf001, "customer_account")
    archived = management.archive_inactive_customers(spark, sf001, out_dir=str(tmp_path / "a"))
    survivors = management.purge_archived_customers(spark, sf001, out_dir=str(tmp_path / "p"))
    assert archived.count() + survivors.count() == accounts.count()
    assert archived.select("archive_id").distinct().count() == archived.count()
    assert archived.join(survivors, "customer_id").count() == 0
    preview = management.archive_inactive_customers(spark, sf001, preview=True)
    assert preview.count() == archived.count()


def test_restore_through_the_whole_chain_equals_the_merged_table(spark, sf0001, odd_dir, tmp_path):
    def restored(folder, name):
        last = read_table(spark, folder, "change_feed").agg(F.max("seq")).first()[0]
        return backups.restore_from_backups(spark, folder, diff_seq=last // 2, to_seq=last, out_dir=f"{tmp_path}/{name}")

    merged = backups.apply_customer_changes(spark, sf0001, out_dir=str(tmp_path / "m"))
    assert sorted(map(tuple, restored(sf0001, "r").collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)
    # Restores leave out changes that name their customer only in their images, which occur among the odd rows.
    named = read_table(spark, odd_dir, "change_feed").dropDuplicates(["seq"]).filter("customer_id is not null")
    merged = merge.apply_changes(read_table(spark, odd_dir, "customer_account"), named, "customer")
    assert sorted(map(tuple, restored(odd_dir, "odd").collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_snapshot_checksums_equal_for_equal_multisets(spark, sf001, tmp_path):
    snap = backups.full_snapshot(spark, sf001, out_dir=str(tmp_path / "s")).collect()
    counts = {r.table_name: r.row_count for r in snap}
    assert counts["order_header"] == read_table(spark, sf001, "order_header").count()
    detail = read_table(spark, sf001, "order_detail")
    reordered = detail.orderBy(F.rand(5))
    assert merge.table_checksum(detail).first() == merge.table_checksum(reordered).first()
    # NULLs in different columns must not collide.
    a = spark.createDataFrame([("x", None)], "p string, q string")
    b = spark.createDataFrame([(None, "x")], "p string, q string")
    assert merge.table_checksum(a).first().checksum != merge.table_checksum(b).first().checksum


def test_compaction_keeps_rows_and_removes_overlap(spark, sf001, tmp_path):
    fragmented = str(tmp_path / "data" / "order_detail.parquet")
    # Many files in load order, so their key ranges overlap.
    read_table(spark, sf001, "order_detail").repartition(12).write.parquet(fragmented)
    before = upkeep_jobs.fragmentation_report(spark, str(tmp_path / "data"), tables=["order_detail"]).first()
    assert before.fragmentation_pct >= 30 and before.advice == "rebuild"
    out = upkeep_jobs.compact_tables(spark, str(tmp_path / "data"), out_dir=str(tmp_path / "c"))
    original = read_table(spark, sf001, "order_detail")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, original.select(*ORDER_DETAIL.fieldNames()).collect()))
    stats = upkeep.fragmentation(upkeep.file_stats(out, "sales_order_detail_id")).first()
    assert stats.fragmentation_pct <= before.fragmentation_pct and stats.overlapping_files == 0


def test_reorganize_rewrites_only_overlapping_files(spark, sf001, tmp_path):
    folder = tmp_path / "data"
    table = str(folder / "order_detail.parquet")
    lines = read_table(spark, sf001, "order_detail").dropDuplicates(["sales_order_detail_id"])
    deciles = "percentile_approx(sales_order_detail_id, array(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9))"
    bounds = list(lines.selectExpr(deciles).first()[0])
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + (F.col("sales_order_detail_id") > F.lit(b)).cast("int")
    # Ten key-range files; then move a few rows of ranges 6 and 8 into the files before them, so those overlap.
    moved = F.when(bucket.isin(6, 8) & (F.col("sales_order_detail_id") % 10 == 0), bucket - 1).otherwise(bucket)
    tagged = lines.withColumn("__b", moved)
    for b in range(10):
        tagged.filter(F.col("__b") == b).drop("__b").coalesce(1).write.mode("append").parquet(table)
    report = upkeep_jobs.fragmentation_report(spark, str(folder), tables=["order_detail"]).first()
    assert report.advice == "reorganize", report
    out = upkeep_jobs.compact_tables(spark, str(folder), out_dir=str(tmp_path / "c"))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, lines.select(*ORDER_DETAIL.fieldNames()).collect()))
    after = upkeep.fragmentation(upkeep.file_stats(out, "sales_order_detail_id")).first()
    assert after.overlapping_files == 0 and after.file_count == report.file_count


def test_covering_copy_skips_files_outside_a_date_range(spark, sf001, tmp_path):
    copies = str(tmp_path / "copies")
    first = upkeep_jobs.build_covering_copies(spark, sf001, copies_dir=copies)
    total_files = first.select(F.col("_metadata.file_path")).distinct().count()
    in_range = spark.read.parquet(f"{copies}/orders_by_date").filter(
        (F.col("order_day") >= F.lit("2024-01-01").cast("date")) & (F.col("order_day") < F.lit("2024-02-01").cast("date"))
    )
    touched = in_range.select(F.col("_metadata.file_path")).distinct().count()
    assert total_files > 2 and touched < total_files
    # A report reading the copy returns the same orders as one reading the table.
    from ledgerlake.plans import reports as report_jobs

    via_copy = report_jobs.orders_in_range(spark, sf001, copies_dir=copies)
    via_table = report_jobs.orders_in_range(spark, sf001)
    assert sorted(map(tuple, via_copy.collect())) == sorted(map(tuple, via_table.collect()))
    # Built again with the same folder: kept, not rebuilt.
    mtime = os.path.getmtime(f"{copies}/orders_by_date")
    upkeep_jobs.build_covering_copies(spark, sf001, copies_dir=copies)
    assert os.path.getmtime(f"{copies}/orders_by_date") == mtime


def test_table_at_ten_percent_is_left_alone(spark, tmp_path):
    schema = ORDER_DETAIL
    for b in range(10):
        keys = [b * 10, b * 10 + 5, 33] if b == 4 else [b * 10, b * 10 + 5]
        rows = spark.createDataFrame([(k,) for k in keys], "id long").select(
            *(F.col("id").cast(f.dataType).alias(f.name) if f.name == "sales_order_detail_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "order_detail.parquet"))
    report = upkeep_jobs.fragmentation_report(spark, str(tmp_path), tables=["order_detail"]).first()
    assert report.fragmentation_pct == 10
    _, figures = upkeep_jobs.compact_table(spark, str(tmp_path / "order_detail.parquet"), "order_detail", str(tmp_path / "out"))
    assert figures["action"] == "none" and not (tmp_path / "out").exists()


def test_loading_fails_on_wrong_columns(spark, sf0001, tmp_path):
    headers = spark.read.parquet(f"{sf0001}/order_header.parquet")
    wrong = {
        "missing": headers.drop("total_due"),
        "renamed": headers.withColumnRenamed("customer_id", "client_id"),
        "retyped": headers.withColumn("status", F.col("status").cast("string")),
    }
    for name, rows in wrong.items():
        rows.write.parquet(str(tmp_path / name))
        with pytest.raises(ValueError, match="does not match"):
            require_columns(spark, str(tmp_path / name), ORDER_HEADER)
        headers.write.mode("append").parquet(str(tmp_path / name))  # one good file beside the bad one
        with pytest.raises(ValueError, match="does not match"):
            require_columns(spark, str(tmp_path / name), ORDER_HEADER)
    require_columns(spark, f"{sf0001}/order_header.parquet", ORDER_HEADER)


def test_small_tables_get_no_advice(spark, tmp_path):
    for _ in range(2):
        spark.range(100).coalesce(1).write.mode("append").parquet(str(tmp_path / "small"))
    table = {"small": (spark.read.parquet(str(tmp_path / "small")), "id")}
    report = upkeep.fragmentation_report(table).first()
    assert (report.fragmentation_pct, report.advice) == (50, "none")
    assert upkeep.fragmentation_report(table, least_bytes=1).first().advice == "rebuild"


def test_audit_and_outbox_hold_each_row_once_after_a_second_run(spark, sf0001, tmp_path):
    from ledgerlake.plans import changes

    for _ in range(2):
        rows = changes.customer_audit_trail(spark, sf0001, audit_dir=f"{tmp_path}/audit", out_dir=f"{tmp_path}/runs").count()
        changes.product_audit_trail(spark, sf0001, audit_dir=f"{tmp_path}/audit", out_dir=f"{tmp_path}/runs")
        alerts = changes.alert_outbox(spark, sf0001, outbox_dir=f"{tmp_path}/outbox", out_dir=f"{tmp_path}/runs").count()
    audit = spark.read.parquet(f"{tmp_path}/audit")
    assert rows > 0 and audit.filter("table_name = 'Sales.Customer'").count() == rows
    assert audit.count() == audit.select("seq").distinct().count() and spark.read.parquet(f"{tmp_path}/outbox").count() == alerts
