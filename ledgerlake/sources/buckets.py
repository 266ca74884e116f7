"""Tables kept in buckets by a key.

All rows of a key lie in one bucket, sorted. Spark then groups such a table by its key, and joins two tables with the same
number of buckets, without moving a row. What a reader must know about the buckets lies beside the files, so any later
session can use them.
"""

from __future__ import annotations

import json
import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.sources.tables import path_exists, read_marker, write_marker

#: Bytes of a bucket to aim for.
BUCKET_BYTES = 128 << 20
#: One task reads a whole bucket. Where a key makes one larger than this, the table is read like any other, and grouping
#: by the key deals its rows to many tasks again.
LARGEST_BUCKET = 8 * BUCKET_BYTES


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file or folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()


def buckets_for(spark: SparkSession, path: str) -> int:
    """A number of buckets that suits data as large as that at ``path``: a power of two, so that tables of different sizes
    can still be joined bucket by bucket."""
    return max(8, 1 << (ceil(stored_bytes(spark, path) / BUCKET_BYTES) - 1).bit_length())


def write_bucketed(rows: DataFrame, path: str, key: str, order: list[str], buckets: int) -> None:
    """Write ``rows`` to the new folder ``path`` in buckets by ``key``, each sorted by ``key`` and ``order``.

    A key with very many rows is dealt to several tasks, each of which writes a file of its own to the key's bucket.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    table = f"ledgerlake_{uuid.uuid4().hex}"
    dealt = rows.hint("rebalance", buckets, key)
    dealt.write.format("parquet").option("path", path).bucketBy(buckets, key).sortBy(key, *order).saveAsTable(table)
    # The name served the writing only; the files stay where they are.
    spark.sql(f"DROP TABLE {table}")
    write_marker(spark, f"{path}/_buckets.json", json.dumps({"schema": rows.schema.jsonValue(), "key": key, "order": order, "buckets": buckets}))


def _largest_bucket(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    sizes: dict[str, int] = {}
    for status in hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("part-"):
            # The bucket's number stands after the last underscore of the file's name.
            bucket = name.rsplit("_", 1)[-1].split(".")[0]
            sizes[bucket] = sizes.get(bucket, 0) + status.getLen()
    return max(sizes.values(), default=0)


def read_bucketed(spark: SparkSession, path: str, largest: int = LARGEST_BUCKET) -> DataFrame:
    """The table at ``path``, known to Spark as bucketed unless one of its buckets exceeds ``largest`` bytes."""
    about = json.loads(read_marker(spark, f"{path}/_buckets.json"))
    schema = StructType.fromJson(about["schema"])
    if _largest_bucket(spark, path) > largest:
        return spark.read.schema(schema).parquet(path)
    table = f"ledgerlake_{uuid.uuid4().hex}"
    key, order = f"`{about['key']}`", ", ".join(f"`{name}`" for name in [about["key"], *about["order"]])
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet LOCATION '{place}' CLUSTERED BY ({key}) SORTED BY ({order}) INTO {about['buckets']} BUCKETS")
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")
