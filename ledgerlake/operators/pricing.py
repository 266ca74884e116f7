"""Validation and application of product price change requests.

Requests are judged as if applied one at a time in ``request_id`` order: a request's old price is the new price of
the latest earlier request for the same product that passed the first three checks, else the product's list price.
That "previous request per product" is found with the skew-safe ordering helper, so a product that receives a
large share of all requests is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import cut, is_blank, match_key
from ledgerlake.operators.sequence import ordered_within_key
from ledgerlake.sources.tables import ensure_checkpoint_dir

# Rejection reasons, in the order the checks run.
PRICE_RULES = ["no_product", "invalid_price", "product_not_found", "price_unchanged"]
NAME_LIMIT = 50


def resolve_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``resolved_id``: the given product id if it exists, else the lowest product id whose name matches the
    request's name (cut to 50 characters) ignoring case and trailing spaces. A given id decides alone."""
    ids = products.select(F.col("product_id").alias("__id"), F.lit(True).alias("__id_found"))
    names = products.groupBy(match_key(F.col("name")).alias("__name_key")).agg(F.min("product_id").alias("__by_name"))
    keyed = requests.withColumn("__name_key", match_key(cut(F.col("product_name"), NAME_LIMIT)))
    joined = keyed.join(ids, keyed["product_id"] == ids["__id"], "left").join(names, "__name_key", "left")
    resolved = F.when(
        F.col("product_id").isNotNull(), F.when(F.col("__id_found"), F.col("product_id"))
    ).otherwise(F.col("__by_name"))
    return joined.withColumn("resolved_id", resolved).drop("__id", "__id_found", "__name_key", "__by_name")


def validate_prices(requests: DataFrame, products: DataFrame) -> DataFrame:
    """One row per request: ``request_id, status, reason, product_id, old_price, new_price`` plus
    ``requested_at``. ``old_price`` is NULL for requests rejected before the product is resolved."""
    resolved = resolve_products(requests, products)
    fail1 = F.col("product_id").isNull() & is_blank(F.col("product_name"))
    fail2 = F.col("new_price").isNull() | (F.col("new_price") < 0)
    fail3 = F.col("resolved_id").isNull()
    ensure_checkpoint_dir(requests.sparkSession)
    # Resolved once: the staged requests feed both the per-product chain and the final verdicts.
    staged = resolved.withColumn(
        "__stage",
        F.when(fail1, F.lit(1)).when(fail2, F.lit(2)).when(fail3, F.lit(3)).otherwise(F.lit(4)),
    ).checkpoint(eager=True)
    eligible = staged.filter(F.col("__stage") == 4)
    chained = ordered_within_key(eligible, ["resolved_id"], "request_id", prev_cols=["new_price"])
    prices = products.select(F.col("product_id").alias("resolved_id"), "list_price")
    chained = chained.join(prices, "resolved_id", "left").withColumn(
        "old_price", F.coalesce(F.col("prev_new_price"), F.col("list_price"))
    ).select("request_id", "old_price")
    judged = staged.join(chained, "request_id", "left")
    reason = (
        F.when(F.col("__stage") == 1, F.lit(PRICE_RULES[0]))
        .when(F.col("__stage") == 2, F.lit(PRICE_RULES[1]))
        .when(F.col("__stage") == 3, F.lit(PRICE_RULES[2]))
        .when(F.col("new_price") == F.col("old_price"), F.lit(PRICE_RULES[3]))
    )
    return judged.select(
        "request_id",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(F.col("__stage") != 1, F.col("resolved_id")).alias("product_id"),
        "old_price",
        "new_price",
        "requested_at",
    )


def accepted_changes(validated: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted requests with the product name: ``request_id, product_id, name, old_list_price, new_list_price,
    modified_date``."""
    accepted = validated.filter(F.col("status") == "accepted")
    return accepted.join(products.select("product_id", "name"), "product_id", "inner").select(
        "request_id",
        "product_id",
        "name",
        F.col("old_price").alias("old_list_price"),
        F.col("new_price").alias("new_list_price"),
        F.col("requested_at").alias("modified_date"),
    )


def apply_prices(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Products with each changed product's price and modified date from its last accepted request."""
    last = changes.groupBy("product_id").agg(
        F.max_by(F.struct("new_list_price", "modified_date"), F.col("request_id")).alias("__last")
    )
    joined = products.join(last, "product_id", "left")
    cols = []
    for c in products.columns:
        if c == "list_price":
            cols.append(F.coalesce(F.col("__last.new_list_price"), F.col(c)).alias(c))
        elif c == "modified_date":
            cols.append(F.coalesce(F.col("__last.modified_date"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
