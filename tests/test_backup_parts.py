"""Snapshots in key ranges, the segmented change log, and the backup cycle (all rows are made up for the tests)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import backup_cycle
from ledgerlake.sources.change_log import ChangeLog, last_changes
from ledgerlake.sources.snapshots import compare_snapshots, differing_ranges, read_snapshot, write_snapshot


def test_only_differing_ranges_are_compared(spark, tmp_path):
    old, new = f"{tmp_path}/old", f"{tmp_path}/new"
    rows = spark.range(-50, 1000).select("id", F.col("id").cast("string").alias("name"), F.when(F.col("id") % 3 > 0, 1).alias("flag"))
    write_snapshot(rows, old, "id", 100)
    changed = rows.filter("id <> 405").withColumn("flag", F.when(F.col("id") == 3, 0).otherwise(F.col("flag")))
    extra = spark.createDataFrame([(2000, None, None)], "id long, name string, flag int")
    write_snapshot(changed.unionByName(extra), new, "id", 100)
    assert differing_ranges(spark, old, new) == [0, 4, 20] and differing_ranges(spark, old, old) == []
    found = {r.id: (r.change_type, r.changed_columns) for r in compare_snapshots(spark, old, new, "id").collect()}
    assert found == {3: ("updated", ["flag"]), 405: ("deleted", []), 2000: ("inserted", [])}
    opened = read_snapshot(spark, old, [4])
    files = {f.split("key_range=")[1].split("/")[0] for f in opened.select("_metadata.file_path").distinct().toPandas().file_path}
    assert files == {"4"} and "PartitionFilters: [isnotnull(key_range" in opened._jdf.queryExecution().toString()
    assert read_snapshot(spark, old).exceptAll(rows).isEmpty() and compare_snapshots(spark, old, old, "id").isEmpty()
    write_snapshot(rows, f"{tmp_path}/other", "id", 7)
    with pytest.raises(ValueError, match="different widths"):
        differing_ranges(spark, old, f"{tmp_path}/other")


def test_few_segments_equal_the_whole_log(spark, tmp_path):
    rng = random.Random(1)
    rows = [(rng.randrange(40), seq, None if rng.random() < 0.2 else (seq,)) for seq in range(1, 400)]
    changes = spark.createDataFrame(rows, "record_id long, seq long, image struct<v: long>").coalesce(1).cache()
    log = ChangeLog(spark, str(tmp_path))
    marks = [20 * n for n in range(1, 18)]
    for upto in marks:
        log.add(changes, upto)
    log.add(changes, marks[-1])  # again: nothing new
    assert [(s.first, s.last) for s in log.cover(10**9)] == [(1, 16), (17, 17)]
    for upto in (0, 20, 70, 160, 335, 340, 399):
        assert len(log.cover(upto)) <= 6
        got = sorted(map(tuple, log.changes_until(upto, changes).collect()))
        assert got == sorted(map(tuple, last_changes(changes.filter(F.col("seq") <= upto)).collect()))
    changes.unpersist()


def test_a_cycle_without_early_changes(spark, sf0001):
    """No change precedes either moment: nothing differs, and the log alone restores the tables."""
    assert backup_cycle.backup_cycle(spark, sf0001, "1990-01-01 00:00", "1990-01-01 00:00").isEmpty()
