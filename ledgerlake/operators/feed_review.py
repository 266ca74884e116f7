"""What the change feed says about the data: how often customers change, where the feed has gaps, what prices do to sales.

The feed is expected with repeated deliveries removed. A change belongs to the record that its key names or, where that
is null, the key in its after image, else in its before image.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import TOTAL
from ledgerlake.operators.changes import CUSTOMER_TABLE, PRODUCT_TABLE
from ledgerlake.operators.sequence import ordered_within_key
from ledgerlake.sources.schemas import CUSTOMER_IMAGE, PRODUCT_IMAGE

#: A stored row comes before every change of its record.
STORED = -(2**63)


def _record(key: str, entity: str) -> Column:
    return F.coalesce(F.col(key), F.col(f"{entity}_after.{key}"), F.col(f"{entity}_before.{key}"))


def change_velocity(feed: DataFrame, max_changes: int) -> DataFrame:
    """Changes of each customer in each calendar month; more than ``max_changes`` are unusual."""
    changes = feed.filter(F.col("table_name") == CUSTOMER_TABLE).withColumn("__customer", _record("customer_id", "customer"))
    month = F.trunc("changed_at", "month").alias("change_month")
    counted = changes.filter("__customer is not null").groupBy(F.col("__customer").alias("customer_id"), month).agg(F.count(F.lit(1)).alias("changes"))
    return counted.withColumn("unusual", F.col("changes") > max_changes)


def feed_gaps(feed: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Changes whose before image is not the state that the record's earlier changes left.

    The first change of a record is held against its row in ``accounts`` or ``products``.
    """
    customers = _gaps(feed, accounts, CUSTOMER_TABLE, "customer", CUSTOMER_IMAGE.fieldNames())
    return customers.unionByName(_gaps(feed, products, PRODUCT_TABLE, "product", PRODUCT_IMAGE.fieldNames()))


def _gaps(feed: DataFrame, stored: DataFrame, table: str, entity: str, fields: list[str]) -> DataFrame:
    key = f"{entity}_id"
    before, after = F.col(f"{entity}_before"), F.col(f"{entity}_after")
    image = F.struct(*fields)
    changes = feed.filter(F.col("table_name") == table).select(_record(key, entity).alias("record_id"), "seq", before.alias("before"), after.alias("state"))
    starts = stored.select(F.col(key).alias("record_id"), F.lit(STORED).alias("seq"), F.lit(None).cast(feed.schema[f"{entity}_before"].dataType).alias("before"), image.alias("state"))
    events = starts.unionByName(changes).filter("record_id is not null")
    linked = ordered_within_key(events, ["record_id"], "seq", prev_cols=["state"]).filter(F.col("seq") != STORED)
    expected, found = F.col("prev_state"), F.col("before")
    differing = F.array_compact(F.array(*(F.when(~expected[f].eqNullSafe(found[f]), F.lit(f)) for f in fields)))
    both = expected.isNotNull() & found.isNotNull()
    judged = linked.withColumn("differing_columns", F.when(both, differing).otherwise(F.array().cast("array<string>")))
    finding = (
        F.when(expected.isNotNull() & found.isNull(), "no_before_image")
        .when(expected.isNull() & found.isNotNull(), "unexpected_before_image")
        .when(F.size("differing_columns") > 0, "different_values")
    )
    return judged.withColumn("finding", finding).filter("finding is not null").select("seq", F.lit(table).alias("table_name"), "record_id", "finding", "differing_columns")


def price_change_impact(feed: DataFrame, headers: DataFrame, lines: DataFrame, days: int = 30) -> DataFrame:
    """Units and revenue of a product in the ``days`` before and after each change of its list price.

    ``lines`` may repeat. Lines and price changes meet on the product and a period of ``days``, of which a change
    touches three at most, so the sales of a best-seller are spread over its periods.
    """
    old, new = F.col("product_before.list_price"), F.col("product_after.list_price")
    both = F.col("product_before").isNotNull() & F.col("product_after").isNotNull()
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    changes = feed.filter((F.col("table_name") == PRODUCT_TABLE) & both & ~old.eqNullSafe(new)).select(
        "seq", _record("product_id", "product").alias("product_id"), "changed_at", old.alias("old_price"), new.alias("new_price")
    )

    def period(moment: Column) -> Column:
        return F.floor(F.unix_date(moment.cast("date")) / int(days))

    dated = (
        lines.select("sales_order_id", "sales_order_detail_id", "product_id", "order_qty", "line_total")
        .join(headers.select("sales_order_id", "order_date"), "sales_order_id")
        .dropDuplicates(["sales_order_id", "sales_order_detail_id"])
        .withColumn("__period", period(F.col("order_date")))
    )
    touched = F.explode(F.sequence(period(F.col("changed_at") - span), period(F.col("changed_at") + span)))
    wanted = changes.select("seq", "product_id", "changed_at", touched.alias("__period"))
    earlier = (F.col("order_date") >= F.col("changed_at") - span) & (F.col("order_date") < F.col("changed_at"))
    later = (F.col("order_date") >= F.col("changed_at")) & (F.col("order_date") < F.col("changed_at") + span)
    sales = wanted.join(dated, ["product_id", "__period"]).filter(earlier | later).groupBy("seq").agg(
        F.sum(F.when(earlier, F.col("order_qty"))).alias("units_before"),
        F.sum(F.when(later, F.col("order_qty"))).alias("units_after"),
        F.sum(F.when(earlier, F.col("line_total"))).alias("revenue_before"),
        F.sum(F.when(later, F.col("line_total"))).alias("revenue_after"),
    )
    latest = headers.agg(F.max("order_date").cast("string")).first()[0]
    figures = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("units_before", "units_after")]
    figures += [F.coalesce(F.col(c), F.lit(0)).cast(TOTAL).alias(c) for c in ("revenue_before", "revenue_after")]
    complete = F.coalesce(F.col("changed_at") + span <= F.lit(latest).cast("timestamp_ntz"), F.lit(False)).alias("after_complete")
    return changes.join(sales, "seq", "left").select(
        "seq", "product_id", "changed_at", "old_price", "new_price", *figures, complete
    )
