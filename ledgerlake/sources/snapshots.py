"""Snapshots of a table that can be compared without reading them whole.

A snapshot lies in parts by ranges of its key, beside a small table with a digest of each range. Two snapshots with the same
ranges differ only where their digests do, so a comparison reads those parts and leaves the others alone.
"""

from __future__ import annotations

import json
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.functions import row_fingerprint
from ledgerlake.sources.tables import read_marker, write_marker

#: Rows of a range to aim for, and the most ranges: their digests are compared on the driver.
RANGE_ROWS, MOST_RANGES = 1_000_000, 4096


def range_width(rows: DataFrame, key: str, least_ranges: int = 16) -> int:
    """How many values of a whole-number ``key`` make one range of ``rows``."""
    count, low, high = rows.agg(F.count("*"), F.min(key), F.max(key)).first()
    ranges = min(max(ceil(count / RANGE_ROWS), least_ranges), MOST_RANGES)
    return max(1, ceil((high - low + 1) / ranges)) if count else 1


def write_snapshot(rows: DataFrame, path: str, key: str, width: int) -> None:
    """Write ``rows`` to the new folder ``path`` in ranges of ``width`` keys, with their digests."""
    spark = rows.sparkSession
    placed = rows.withColumn("key_range", F.floor(F.col(key) / width))
    placed.hint("rebalance", "key_range").write.partitionBy("key_range").parquet(f"{path}/rows")
    write_marker(spark, f"{path}/_snapshot.json", json.dumps({"schema": rows.schema.jsonValue(), "width": width}))
    written = read_snapshot(spark, path, with_range=True)
    print_of_row = row_fingerprint(written.drop("key_range")).cast("decimal(38,0)")
    written.groupBy("key_range").agg(F.count("*").alias("row_count"), F.sum(print_of_row).alias("digest")).coalesce(1).write.parquet(f"{path}/digests")


def read_snapshot(spark: SparkSession, path: str, ranges: list[int] | None = None, with_range: bool = False) -> DataFrame:
    """The rows of a snapshot, or those in some of its ranges; other parts are not opened."""
    schema = StructType.fromJson(json.loads(read_marker(spark, f"{path}/_snapshot.json"))["schema"])
    rows = spark.read.schema(StructType([*schema.fields]).add("key_range", "long")).parquet(f"{path}/rows")
    if ranges is not None:
        rows = rows.filter(F.col("key_range").isin(ranges))
    return rows if with_range else rows.drop("key_range")


def snapshot_width(spark: SparkSession, path: str) -> int:
    return json.loads(read_marker(spark, f"{path}/_snapshot.json"))["width"]


def differing_ranges(spark: SparkSession, old: str, new: str) -> list[int]:
    """The ranges in which two snapshots differ. Both must have ranges of the same width."""
    if snapshot_width(spark, old) != snapshot_width(spark, new):
        raise ValueError(f"{old} and {new} have ranges of different widths")
    digests = [spark.read.parquet(f"{path}/digests") for path in (old, new)]
    # A range whose rows are all equal stands in both tables with the same figures.
    once = digests[0].unionByName(digests[1]).groupBy("key_range", "row_count", "digest").count().filter("count = 1")
    return sorted(row.key_range for row in once.select("key_range").distinct().collect())


def compare_snapshots(spark: SparkSession, old: str, new: str, key: str) -> DataFrame:
    """Every key whose row differs: ``key``, ``change_type``, ``changed_columns`` and the new row's other columns.

    ``change_type`` is ``inserted``, ``deleted`` or ``updated``; only updates list columns. Two nulls are equal.
    """
    ranges = differing_ranges(spark, old, new)
    before, after = read_snapshot(spark, old, ranges), read_snapshot(spark, new, ranges)
    fields = [name for name in after.columns if name != key]
    past = before.select(F.col(key).alias("__key"), F.struct(*fields).alias("__past"))
    both = after.join(past, F.col(key) == F.col("__key"), "full_outer")
    differing = F.array_compact(F.array(*(F.when(~F.col(name).eqNullSafe(F.col(f"__past.{name}")), F.lit(name)) for name in fields)))
    change = (
        F.when(F.col("__key").isNull(), "inserted")
        .when(F.col(key).isNull(), "deleted")
        .when(F.size(differing) > 0, "updated")
    )
    columns = F.when(F.col("change_type") == "updated", differing).otherwise(F.array().cast("array<string>"))
    return (
        both.withColumn("change_type", change)
        .filter("change_type is not null")
        .select(F.coalesce(key, "__key").alias(key), "change_type", columns.alias("changed_columns"), *fields)
    )
