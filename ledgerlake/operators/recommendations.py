"""Products to recommend to customers, learned from what others in their territory bought."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import ts_lit
from ledgerlake.operators.sequence import ordered_within_key
from ledgerlake.sources.tables import ensure_checkpoint_dir

#: Buyers that a territory must have before its own taste counts as much as everybody's.
PRIOR_BUYERS = 1000


def recommend_products(headers: DataFrame, lines: DataFrame, cutoff: dt.datetime, k: int = 10) -> DataFrame:
    """For each customer with an order line before ``cutoff`` the ``k`` best products that they have not bought yet.

    A product's score in a territory is its share of buyers there, drawn towards its share of all buyers. Products that
    a territory never bought follow, by all buyers. A customer who bought ``n`` products needs to look at no more than the
    first ``n + k`` places of a list, so the work grows with the purchases and not with customers times products.
    """
    ensure_checkpoint_dir(headers.sparkSession)
    past = headers.filter(F.col("order_date") < ts_lit(cutoff)).select("sales_order_id", "customer_id", "territory_id", "order_date")
    latest = F.max(F.struct("order_date", "sales_order_id", "territory_id")).alias("latest")
    bought = past.join(lines.select("sales_order_id", "product_id"), "sales_order_id").groupBy("customer_id", "product_id").agg(latest).checkpoint()
    customers = bought.groupBy("customer_id").agg(F.max("latest").alias("latest"), F.count("*").alias("owned"))
    customers = customers.select("customer_id", F.col("latest.territory_id").alias("territory"), "owned").checkpoint()

    local = bought.join(customers, "customer_id").groupBy("territory", "product_id").agg(F.count("*").alias("buyers")).checkpoint()
    overall = local.groupBy("product_id").agg(F.sum("buyers").alias("all_buyers")).checkpoint()
    everybody = customers.count()
    crowds = customers.groupBy("territory").agg(F.count("*").alias("crowd"))
    share = F.col("all_buyers") / F.lit(max(everybody, 1))
    score = (F.col("buyers") + PRIOR_BUYERS * share) / (F.col("crowd") + PRIOR_BUYERS)
    lists = (
        local.filter("territory is not null").join(crowds, "territory").join(overall, "product_id").select("territory", "product_id", score.alias("score"))
        .unionByName(overall.select(F.lit(None).cast("int").alias("territory"), "product_id", share.alias("score")))
        .withColumn("best_first", F.struct(-F.col("score"), "product_id"))
    )
    lists = ordered_within_key(lists, ["territory"], "best_first", position="place")
    lists = lists.select(F.col("territory").alias("list"), F.col("place").alias("list_place"), "product_id")

    sources = F.explode(F.array(F.col("territory"), F.lit(None).cast("int"))).alias("source")
    places = customers.select("customer_id", "owned", sources).select("customer_id", "source", F.explode(F.sequence(F.lit(1), F.col("owned") + k)).alias("place"))
    offered = places.join(lists, F.col("source").eqNullSafe(F.col("list")) & (F.col("place") == F.col("list_place")))
    fresh = offered.join(bought.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti")
    ranked = fresh.groupBy("customer_id", "product_id").agg(F.min(F.struct(F.col("source").isNull(), "place")).alias("order"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("order"))
    return ranked.withColumn("product_rank", rank).filter(F.col("product_rank") <= k).select("customer_id", "product_rank", "product_id")
