"""Taking back what someone changed, while what others changed stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.changes import PRODUCT_TABLE, action_type
from ledgerlake.operators.merge import PRODUCT_IMAGE_COLUMNS

_VALUES = [name for name in PRODUCT_IMAGE_COLUMNS if name != "product_id"]


def replay_products(products: DataFrame, feed: DataFrame, undone: Column) -> DataFrame:
    """``products`` after all changes in ``feed`` but the ``undone`` ones.

    An insert sets every column, an update only those that its statement named, a delete removes the product until the next
    insert. Each column then has the value that was assigned last, which one grouping finds without sorting any product's
    history. Updates of products that do not exist change nothing. Columns that changes lack keep their stored value.
    """
    key = F.coalesce("product_id", "product_after.product_id", "product_before.product_id")
    kept = feed.filter((F.col("table_name") == PRODUCT_TABLE) & ~F.coalesce(undone, F.lit(False)))
    changes = kept.withColumn("__key", key).withColumn("__action", action_type()).filter("__key is not null")
    whole = F.col("__action") != "UPDATE"

    def last(value: Column, counts: Column) -> Column:
        return F.max_by(F.struct(value.alias("value")), F.when(counts, F.col("seq")))

    assigned = [last(F.col(f"product_after.{name}"), whole | F.array_contains("set_columns", name)).alias(f"__{name}") for name in _VALUES]
    latest = changes.groupBy("__key").agg(last(F.col("__action"), whole).alias("__whole"), *assigned)
    joined = products.join(latest, F.col("product_id") == F.col("__key"), "full_outer")
    exists = F.coalesce(F.col("__whole.value") == "INSERT", F.col("product_id").isNotNull())
    columns = [
        F.coalesce("product_id", "__key").alias(name) if name == "product_id"
        else F.when(F.col(f"__{name}").isNotNull(), F.col(f"__{name}.value")).otherwise(F.col(name)).alias(name) if name in _VALUES
        else F.col(name)
        for name in products.columns
    ]
    return joined.filter(exists).select(*columns)
