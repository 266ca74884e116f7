"""A change log in segments that keep only the last image of each record.

Each addition to the log becomes a segment. Whenever four segments of one size have come together, a segment four times as
long is written from them, and the short ones stay. Any earlier state is then found from a few segments, long ones first,
instead of all changes since the beginning.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Segments that make a longer one.
FAN = 4


def last_changes(changes: DataFrame) -> DataFrame:
    """The last of the changes of each record: ``record_id``, ``seq`` and ``image``, which is null if the record was deleted."""
    last = F.max_by(F.struct("seq", "image"), "seq").alias("last")
    return changes.groupBy("record_id").agg(last).select("record_id", "last.seq", "last.image")


class Segment(NamedTuple):
    """Additions ``first`` to ``last`` of the log, numbered from 1, which reach up to the change ``upto``."""

    first: int
    last: int
    upto: int
    path: str


class ChangeLog:
    """The log of one table in ``folder``. Changes have ``record_id``, ``seq`` and ``image``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def segments(self) -> list[Segment]:
        """All segments that were written to their end."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/segment_*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        names = sorted(status.getPath().getParent().getName() for status in found)
        return [Segment(*map(int, name.split("_")[1:4]), f"{self.folder}/{name}") for name in names]

    def add(self, changes: DataFrame, upto: int) -> None:
        """Add the changes after those that the log holds, up to the one numbered ``upto``.

        Running it again with the same ``upto`` changes nothing, so a failed job can simply be repeated.
        """
        newest = max(self.segments(), key=lambda s: (s.last, s.upto), default=Segment(0, 0, -(2**63), ""))
        if upto > newest.upto:
            number = newest.last + 1
            new = changes.filter((F.col("seq") > newest.upto) & (F.col("seq") <= upto))
            self._write(last_changes(new), number, number, upto)
        self._join_segments()

    def _write(self, rows: DataFrame, first: int, last: int, upto: int) -> None:
        rows.write.parquet(f"{self.folder}/segment_{first}_{last}_{upto}_{uuid.uuid4().hex[:8]}")

    def _join_segments(self) -> None:
        length = FAN
        while True:
            known = {(s.first, s.last): s for s in self.segments()}
            newest = max((last for _, last in known), default=0)
            if length > newest:
                return
            last = newest // length * length
            first = last - length + 1
            parts = [known[start, start + length // FAN - 1] for start in range(first, last, length // FAN)] if length > FAN else [known[n, n] for n in range(first, last + 1)]
            if (first, last) not in known:
                joined = self.spark.read.parquet(*(part.path for part in parts))
                self._write(last_changes(joined), first, last, parts[-1].upto)
            length *= FAN

    def cover(self, upto: int) -> list[Segment]:
        """The fewest segments that hold every addition reaching no further than ``upto``."""
        chosen: list[Segment] = []
        usable = [s for s in self.segments() if s.upto <= upto]
        while following := [s for s in usable if s.first == (chosen[-1].last + 1 if chosen else 1)]:
            chosen.append(max(following, key=lambda s: s.last))
        return chosen

    def changes_until(self, upto: int, later: DataFrame) -> DataFrame:
        """The last change of each record up to ``upto``. What no segment reaches is taken from ``later``, the changes themselves."""
        chosen = self.cover(upto)
        reached = chosen[-1].upto if chosen else -(2**63)
        rest = later.filter((F.col("seq") > reached) & (F.col("seq") <= upto)).select("record_id", "seq", "image")
        parts = self.spark.read.schema(rest.schema).parquet(*(s.path for s in chosen)).unionByName(rest) if chosen else rest
        return last_changes(parts)
