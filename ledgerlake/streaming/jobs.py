"""Structured Streaming jobs over the change feed, order headers and request log.

Each job reads its table as a file stream with the declared schema, keeps its progress in a checkpoint folder,
and writes so that a stop and restart neither loses nor repeats output:

* repeated deliveries are dropped with streaming ``dropDuplicates`` on the delivery key (the seen keys live in
  Spark's state store, partitioned across executors);
* per-statement, per-month and per-customer figures are streaming aggregations in update mode, whose state holds
  the running values; each micro-batch merges the groups it changed into a written table (see :func:`current_rows`),
  which so holds every alert, month or customer once;
* row-level output goes to a file sink (exactly once through its commit log) or to per-batch folders written the
  same idempotent way.

``start_*`` functions start the queries under a target folder and return them: with ``once=True`` they drain the
input available now and stop, otherwise they keep running on a processing-time trigger. The job functions named
after each stream drain once into a new run folder and return the final result as a DataFrame. ``current_*``
functions read the current result of a target folder at any time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructType

from ledgerlake.operators import analytics, changes, governance, merge
from ledgerlake.operators.changes import CUSTOMER_TABLE, PRODUCT_TABLE
from ledgerlake.sources.schemas import ALERT_OUTBOX, CHANGE_FEED, CUSTOMER_ACCOUNT, MONTHLY_TOTALS, ORDER_HEADER, REQUEST_LOG, TABLES
from ledgerlake.sources.tables import new_run_dir, path_exists, read_table, require_columns, table_path

TRIGGER_EVERY = "30 seconds"
RECIPIENTS = "dba-alerts@example.com"
# Parts in which a maintained table is rewritten. A running stream must keep the number it began with.
BUCKETS = 64
# The customer table with a mark for customers who are gone.
CUSTOMER_COPY = StructType([*CUSTOMER_ACCOUNT.fields]).add("deleted", BooleanType())


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """A file stream over a stored table (a single Parquet file or a folder of them), in file order."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema or TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def per_batch_writer(target: str, transform: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing ``transform(batch)`` to ``target/batch_id=<id>``, replacing it on a retry."""

    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def current_rows(
    spark: SparkSession, table: str, schema: StructType, before: int | None = None, buckets: list[int] | None = None
) -> DataFrame:
    """The current rows of a table that a stream maintains.

    Rows lie in buckets by a hash of their key. A batch writes the buckets it changes anew, as ``version=<batch id>``, and
    leaves the others alone, so the newest whole version of each bucket counts. A batch that is run again after a failure
    starts from the versions ``before`` its own, and nothing is counted twice.
    """
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(table).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def found(pattern: str) -> list:
        return [status.getPath() for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table}/{pattern}")) or []]

    whole = {path.getParent().getName() for path in found("version=*/_SUCCESS")}
    newest: dict[int, int] = {}
    for path in found("version=*/bucket=*"):
        version, bucket = (int(name.split("=")[1]) for name in (path.getParent().getName(), path.getName()))
        if path.getParent().getName() in whole and (before is None or version < before):
            newest[bucket] = max(version, newest.get(bucket, version))
    paths = [f"{table}/version={v}/bucket={b}" for b, v in newest.items() if buckets is None or b in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _write_version(rows: DataFrame, table: str, version: int, key: list[str], buckets: int) -> None:
    placed = rows.withColumn("bucket", _bucket(key, buckets)).repartition("bucket")
    placed.write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/version={version}")


def _bucket(key: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def _table_writer(
    table: str, schema: StructType, key: list[str], merge_rows: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = BUCKETS
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that replaces the touched buckets of ``table`` by ``merge_rows(their rows, batch)``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Written first, the running figures are computed once for all that follows.
        changes_path = f"{table}_changes/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(changes_path)
        batch = batch.sparkSession.read.schema(batch.schema).parquet(changes_path)
        touched = [row[0] for row in batch.select(_bucket(key, buckets)).distinct().collect()]
        if touched:
            stored = current_rows(batch.sparkSession, table, schema, batch_id, touched)
            _write_version(merge_rows(stored, batch).select(*schema.fieldNames()), table, batch_id, key, buckets)

    return write


def _replace(key: list[str], new_rows: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Rows of the batch's groups instead of those stored for them."""

    def merge_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
        changed = batch.select(*(F.col(k).alias(f"__{k}") for k in key))
        same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in key))
        return stored.join(changed, same, "left_anti").unionByName(new_rows(batch))

    return merge_rows


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=TRIGGER_EVERY)


def start_batches(stream: DataFrame, checkpoint: str, writer, mode: str = "append", once: bool = True) -> StreamingQuery:
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    return _trigger(w, once).start()


def start_files(stream: DataFrame, checkpoint: str, path: str, once: bool = True) -> StreamingQuery:
    w = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .outputMode("append")
    )
    return _trigger(w, once).start()


def drain(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


# ---------------------------------------------------------------- change feed: audit rows and alerts


def start_audit_stream(
    spark: SparkSession,
    data_dir: str,
    target: str,
    files_per_batch: int | None = None,
    once: bool = True,
    recipients: str = RECIPIENTS,
) -> list[StreamingQuery]:
    """Start the audit query (audit rows per new seq) and the alert query, which keeps the outbox.

    The outbox holds each alert once. The feed does not mark the end of a statement, so an alert's row count and time can
    still change while later rows of its statement arrive; send alerts once the input is drained.
    """
    feed = stream_table(spark, data_dir, "change_feed", CHANGE_FEED, files_per_batch).dropDuplicates(["seq"])
    audit_q = start_batches(
        feed, f"{target}/_checkpoints/audit", per_batch_writer(f"{target}/audit", changes.all_audit_rows), "append", once
    )
    key = ["statement_id"]
    alerts = _replace(key, lambda figures: changes.alerts_from_figures(figures, recipients))
    alerts_q = start_batches(
        changes.statement_figures(feed),
        f"{target}/_checkpoints/alert_outbox",
        _table_writer(f"{target}/alert_outbox", ALERT_OUTBOX, key, alerts),
        "update",
        once,
    )
    return [audit_q, alerts_q]


def current_audit(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/audit").drop("batch_id").select(*changes.AUDIT_COLUMNS)


def current_outbox(spark: SparkSession, target: str) -> DataFrame:
    """The alert outbox as it stands."""
    return current_rows(spark, f"{target}/alert_outbox", ALERT_OUTBOX)


def audit_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the audit stream over all available changes and return the audit rows; the alert outbox of the same
    run is :func:`current_outbox` of its folder."""
    run = new_run_dir(spark, "audit_stream", out_dir)
    drain(start_audit_stream(spark, data_dir, run))
    return current_audit(spark, run)


def start_price_alert_stream(
    spark: SparkSession, data_dir: str, target: str, once: bool = True
) -> list[StreamingQuery]:
    feed = stream_table(spark, data_dir, "change_feed", CHANGE_FEED).dropDuplicates(["seq"])
    products = feed.filter(F.col("table_name") == PRODUCT_TABLE)
    key = ["statement_id"]
    alerts = _replace(key, lambda figures: changes.alerts_from_figures(figures, RECIPIENTS).filter("alert_type = 'price_change'"))
    writer = _table_writer(f"{target}/price_alerts", ALERT_OUTBOX, key, alerts)
    return [start_batches(changes.statement_figures(products), f"{target}/_checkpoints/price_alerts", writer, "update", once)]


def current_price_alerts(spark: SparkSession, target: str) -> DataFrame:
    return current_rows(spark, f"{target}/price_alerts", ALERT_OUTBOX).select(*changes.ALERT_COLUMNS)


def price_alert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price-change alerts from the change feed as a stream; a statement is judged on all its distinct rows,
    however they were split over batches."""
    run = new_run_dir(spark, "price_alert_stream", out_dir)
    drain(start_price_alert_stream(spark, data_dir, run))
    return current_price_alerts(spark, run)


# ---------------------------------------------------------------- order headers


def start_order_ingest_stream(spark: SparkSession, data_dir: str, target: str, once: bool = True) -> list[StreamingQuery]:
    require_columns(spark, table_path(data_dir, "order_header"), ORDER_HEADER)
    orders = stream_table(spark, data_dir, "order_header", ORDER_HEADER).dropDuplicates(["sales_order_id"])
    return [start_files(orders, f"{target}/_checkpoints/orders", f"{target}/order_header", once)]


def order_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append each order once to the clean order table, whatever batch or restart a repeat arrives in."""
    run = new_run_dir(spark, "order_ingest_stream", out_dir)
    drain(start_order_ingest_stream(spark, data_dir, run))
    return spark.read.schema(ORDER_HEADER).parquet(f"{run}/order_header")


def start_monthly_sales_stream(
    spark: SparkSession, data_dir: str, target: str, once: bool = True
) -> list[StreamingQuery]:
    orders = stream_table(spark, data_dir, "order_header", ORDER_HEADER).dropDuplicates(["sales_order_id"])
    key = ["sales_year", "sales_month"]
    # A row for each month: one bucket holds them all.
    writer = _table_writer(f"{target}/monthly_totals", MONTHLY_TOTALS, key, _replace(key, lambda totals: totals), buckets=1)
    return [start_batches(analytics.monthly_order_totals(orders), f"{target}/_checkpoints/monthly", writer, "update", once)]


def current_monthly_totals(spark: SparkSession, target: str) -> DataFrame:
    return current_rows(spark, f"{target}/monthly_totals", MONTHLY_TOTALS)


def monthly_sales_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly order counts and revenue kept current as orders stream in; late orders restate their month."""
    run = new_run_dir(spark, "monthly_sales_stream", out_dir)
    drain(start_monthly_sales_stream(spark, data_dir, run))
    return current_monthly_totals(spark, run)


# ---------------------------------------------------------------- request log


def start_slow_request_stream(
    spark: SparkSession, data_dir: str, target: str, threshold_seconds: int = 30, once: bool = True
) -> list[StreamingQuery]:
    log = stream_table(spark, data_dir, "request_log", REQUEST_LOG)
    slow = governance.long_running_requests(log, threshold_seconds)
    return [start_files(slow, f"{target}/_checkpoints/slow", f"{target}/slow_requests", once)]


def slow_request_stream(
    spark: SparkSession, data_dir: str, threshold_seconds: int = 30, out_dir: str | None = None
) -> DataFrame:
    """Long-running user requests flagged from the request log as a stream."""
    run = new_run_dir(spark, "slow_request_stream", out_dir)
    drain(start_slow_request_stream(spark, data_dir, run, threshold_seconds))
    return spark.read.parquet(f"{run}/slow_requests")


def start_access_violation_stream(
    spark: SparkSession, data_dir: str, target: str, once: bool = True
) -> list[StreamingQuery]:
    """Review each micro-batch of the request log against the entitlements (a static table) and keep the
    accesses no grant covers."""
    entitlements = read_table(spark, data_dir, "role_entitlement")
    log = stream_table(spark, data_dir, "request_log", REQUEST_LOG)

    def violations(batch: DataFrame) -> DataFrame:
        return governance.access_review(batch, entitlements).filter(~F.col("covered"))

    return [start_batches(log, f"{target}/_checkpoints/violations", per_batch_writer(f"{target}/violations", violations), once=once)]


def access_violation_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logged accesses no role grant covers, from the request log as a stream."""
    run = new_run_dir(spark, "access_violation_stream", out_dir)
    drain(start_access_violation_stream(spark, data_dir, run))
    if not path_exists(spark, f"{run}/violations"):
        entitlements = read_table(spark, data_dir, "role_entitlement")
        return governance.access_review(read_table(spark, data_dir, "request_log").limit(0), entitlements)
    return spark.read.parquet(f"{run}/violations").drop("batch_id")


# ---------------------------------------------------------------- customer mirror


def start_customer_mirror_stream(
    spark: SparkSession, data_dir: str, target: str, once: bool = True
) -> list[StreamingQuery]:
    """Keep a copy of the customer table current.

    The change with the highest seq decides, whatever order changes arrive in. The copy starts as the stored table.
    """
    copy = f"{target}/customer_copy"
    if not path_exists(spark, f"{copy}/version=-1/_SUCCESS"):
        stored = read_table(spark, data_dir, "customer_account").withColumn("deleted", F.lit(False))
        _write_version(stored, copy, -1, ["customer_id"], BUCKETS)
    feed = stream_table(spark, data_dir, "change_feed", CHANGE_FEED).dropDuplicates(["seq"])
    latest = (
        changes.named_customers(feed.filter(F.col("table_name") == CUSTOMER_TABLE))
        .filter("customer_id is not null")
        .groupBy("customer_id")
        .agg(F.max_by(F.struct(F.col("customer_after").alias("image")), F.col("seq")).alias("last"))
    )
    writer = _table_writer(copy, CUSTOMER_COPY, ["customer_id"], _with_latest)
    return [start_batches(latest, f"{target}/_checkpoints/mirror", writer, "update", once)]


def _with_latest(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """``stored`` customers after their ``latest`` changes.

    Deleted ones stay, marked: columns that the feed lacks are theirs again if they are inserted anew.
    """
    changed = latest.select(F.col("customer_id").alias("__key"), F.col("last.image").alias("__image"))
    joined = stored.join(changed, F.col("customer_id") == F.col("__key"), "full_outer")
    columns = []
    for name in stored.columns:
        if name == "customer_id":
            value = F.coalesce("customer_id", "__key")
        elif name == "deleted":
            value = F.when(F.col("__key").isNotNull(), F.col("__image").isNull()).otherwise(F.col(name))
        elif name in merge.CUSTOMER_IMAGE_COLUMNS:
            value = F.when(F.col("__image").isNotNull(), F.col(f"__image.{name}")).otherwise(F.col(name))
        else:
            value = F.col(name)
        columns.append(value.alias(name))
    return joined.select(*columns)


def current_mirror(spark: SparkSession, target: str) -> DataFrame:
    """The customer copy as it stands."""
    return current_rows(spark, f"{target}/customer_copy", CUSTOMER_COPY).filter("not deleted").drop("deleted")


def customer_mirror_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A current copy of the customer table, kept by applying customer changes as they stream in."""
    run = new_run_dir(spark, "customer_mirror_stream", out_dir)
    drain(start_customer_mirror_stream(spark, data_dir, run))
    return current_mirror(spark, run)
