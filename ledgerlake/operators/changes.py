"""Change-feed processing: classify row changes, write audit rows and raise alerts per statement.

The feed has one row per changed row with its before and after images. Audit rows are one per changed row; alerts
are one per statement (all rows of a statement share ``statement_id``), so a statement that deletes many rows raises
one alert. Rows delivered twice carry the same ``seq`` and are counted once.

Every function here is a plain DataFrame transformation, so the same code serves batch jobs and the micro-batches
of the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import money_div

CUSTOMER_TABLE = "Sales.Customer"
PRODUCT_TABLE = "Production.Product"

# Audit descriptions, exact text per table and action; <id> is the changed key and <user> the actor.
AUDIT_TEXT = {
    (CUSTOMER_TABLE, "INSERT"): "New customer added with CustomerID: <id>",
    (CUSTOMER_TABLE, "UPDATE"): "Customer info updated for CustomerID: <id>",
    (CUSTOMER_TABLE, "DELETE"): "The record that was deleted by <user> belong to customer with CustomerId: <id>",
    (PRODUCT_TABLE, "INSERT"): "New product created. ProductID: <id>",
    (PRODUCT_TABLE, "UPDATE"): "Product details updated. ProductID: <id>",
    (PRODUCT_TABLE, "DELETE"): "Product deleted by <user>. ProductID: <id>",
}

# Alert messages (subject, body): delete alerts per table, then the sensitive-update and price alerts.
DELETE_ALERTS = {
    CUSTOMER_TABLE: ("CRITICAL: Customer Record Deleted", "A customer record has been removed from the system."),
    PRODUCT_TABLE: ("ALERT: Product Record Deleted", "A product has been removed from the inventory."),
}
SENSITIVE_ALERT = (
    "SECURITY ALERT: Sensitive Customer Data Modified",
    "A critical update occurred: PersonID or AccountNumber was modified.",
)
PRICE_ALERT = ("PRICE ALERT: Significant Price Change", "A product price has been changed by more than 10%. Please review.")

ALERT_COLUMNS = ["table_name", "statement_id", "alert_type", "subject", "body", "raised_at", "row_count"]
AUDIT_COLUMNS = [
    "seq",
    "audit_id",
    "table_name",
    "action_type",
    "record_id",
    "action_user",
    "action_date_time",
    "description",
]


def _before(table: Column) -> Column:
    return F.when(table == CUSTOMER_TABLE, F.col("customer_before").isNotNull()).otherwise(
        F.col("product_before").isNotNull()
    )


def _after(table: Column) -> Column:
    return F.when(table == CUSTOMER_TABLE, F.col("customer_after").isNotNull()).otherwise(
        F.col("product_after").isNotNull()
    )


def action_type() -> Column:
    """UPDATE when both images are present, INSERT when only the after image is, else DELETE."""
    table = F.col("table_name")
    has_before, has_after = _before(table), _after(table)
    return (
        F.when(has_before & has_after, F.lit("UPDATE"))
        .when(has_after, F.lit("INSERT"))
        .otherwise(F.lit("DELETE"))
    )


def record_key() -> Column:
    """The changed key for the row's table."""
    return F.when(F.col("table_name") == CUSTOMER_TABLE, F.col("customer_id")).otherwise(F.col("product_id"))


def named_customers(feed: DataFrame) -> DataFrame:
    """``feed`` with ``customer_id`` filled in where a change names its customer only in its row images.

    The key in the after image counts first, then the one in the before image.
    """
    keys = F.coalesce("customer_id", "customer_after.customer_id", "customer_before.customer_id")
    return feed.withColumn("customer_id", keys)


def with_action(feed: DataFrame) -> DataFrame:
    return feed.withColumn("action_type", action_type()).withColumn("record_key", record_key())


def classify_changes(feed: DataFrame) -> DataFrame:
    """One row per change: seq, statement, table, changed key and action."""
    return with_action(feed).select(
        "seq", "statement_id", "table_name", F.col("record_key").alias("record_id"), "action_type"
    )


def _description(table: str) -> Column:
    key = F.col("record_key").cast("string")
    branches = None
    for action in ("INSERT", "UPDATE", "DELETE"):
        prefix, _, rest = AUDIT_TEXT[(table, action)].partition("<id>")
        if "<user>" in prefix:
            head, _, tail = prefix.partition("<user>")
            text = F.concat(F.lit(head), F.col("actor"), F.lit(tail), key, F.lit(rest))
        else:
            text = F.concat(F.lit(prefix), key, F.lit(rest))
        cond = F.col("action_type") == action
        branches = F.when(cond, text) if branches is None else branches.when(cond, text)
    return branches


def audit_trail(feed: DataFrame, table: str) -> DataFrame:
    """One audit row per change of ``table``. ``audit_id`` is the change's ``seq``: unique, and the same on a retry.

    A customer change without a key is recorded under the key in its images; one without any has no description.
    """
    return _audit_rows(feed.filter(F.col("table_name") == table), _description(table))


def _audit_rows(changes: DataFrame, description: Column) -> DataFrame:
    return with_action(named_customers(changes)).select(
        "seq",
        F.col("seq").alias("audit_id"),
        "table_name",
        "action_type",
        F.col("record_key").cast("string").alias("record_id"),
        F.col("actor").alias("action_user"),
        F.col("changed_at").alias("action_date_time"),
        description.alias("description"),
    )


def all_audit_rows(feed: DataFrame) -> DataFrame:
    """Audit rows of both tables from one pass over the feed."""
    texts = F.when(F.col("table_name") == CUSTOMER_TABLE, _description(CUSTOMER_TABLE)).otherwise(_description(PRODUCT_TABLE))
    return _audit_rows(feed.filter(F.col("table_name").isin(CUSTOMER_TABLE, PRODUCT_TABLE)), texts)


def recent_audit(audit: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest audit rows; equal times go to the higher seq."""
    return audit.orderBy(F.desc("action_date_time"), F.desc("seq")).limit(n)


def _statement_alerts(flagged: DataFrame, alert_type: str, subject: Column, body: Column) -> DataFrame:
    """One alert per statement with a qualifying row. ``flagged`` has a boolean ``qualifies`` per change row."""
    per_statement = flagged.groupBy("statement_id").agg(
        F.first("table_name").alias("table_name"),
        F.min("changed_at").alias("raised_at"),
        F.count(F.when(F.col("qualifies"), F.lit(1))).alias("row_count"),
    )
    return per_statement.filter(F.col("row_count") > 0).select(
        "table_name",
        "statement_id",
        F.lit(alert_type).alias("alert_type"),
        subject.alias("subject"),
        body.alias("body"),
        "raised_at",
        F.col("row_count").cast("long"),
    )


def delete_alerts(feed: DataFrame) -> DataFrame:
    flagged = with_action(feed).withColumn("qualifies", F.col("action_type") == "DELETE")
    table = F.col("table_name")
    subject = F.when(table == CUSTOMER_TABLE, F.lit(DELETE_ALERTS[CUSTOMER_TABLE][0])).otherwise(
        F.lit(DELETE_ALERTS[PRODUCT_TABLE][0])
    )
    body = F.when(table == CUSTOMER_TABLE, F.lit(DELETE_ALERTS[CUSTOMER_TABLE][1])).otherwise(
        F.lit(DELETE_ALERTS[PRODUCT_TABLE][1])
    )
    return _statement_alerts(flagged, "delete", subject, body)


def sensitive_update_alerts(feed: DataFrame, watched: str = "person_id") -> DataFrame:
    """Customer update statements that assign ``watched``, even to its old value."""
    rows = with_action(feed.filter(F.col("table_name") == CUSTOMER_TABLE))
    flagged = rows.withColumn(
        "qualifies",
        (F.col("action_type") == "UPDATE") & F.coalesce(F.array_contains("set_columns", watched), F.lit(False)),
    )
    return _statement_alerts(flagged, "sensitive_update", F.lit(SENSITIVE_ALERT[0]), F.lit(SENSITIVE_ALERT[1]))


def price_change_alerts(feed: DataFrame, threshold: str = "0.10") -> DataFrame:
    """Product update statements where some list price moved by more than ``threshold`` of a positive old price.

    The ratio is truncated to 4 decimals before the comparison, so a 10.005% change does not alert.
    """
    rows = with_action(feed.filter(F.col("table_name") == PRODUCT_TABLE))
    old = F.col("product_before.list_price")
    new = F.col("product_after.list_price")
    ratio = money_div(F.abs(new - old), old)
    flagged = rows.withColumn(
        "qualifies",
        F.coalesce(
            (F.col("action_type") == "UPDATE")
            & F.array_contains("set_columns", "list_price")
            & (old > 0)
            & (ratio > F.lit(threshold).cast("decimal(19,4)")),
            F.lit(False),
        ),
    )
    return _statement_alerts(flagged, "price_change", F.lit(PRICE_ALERT[0]), F.lit(PRICE_ALERT[1]))


def with_alert_flags(feed: DataFrame, watched: str = "person_id", threshold: str = "0.10") -> DataFrame:
    """``feed`` with what each change means for alerts: ``is_delete``, ``is_sensitive`` (assigns ``watched``) and
    ``is_price_move`` (a list price moved by more than ``threshold`` of a positive old one)."""
    old = F.col("product_before.list_price")
    new = F.col("product_after.list_price")
    is_update = F.col("action_type") == "UPDATE"
    price_moved = (
        is_update
        & (F.col("table_name") == PRODUCT_TABLE)
        & F.array_contains("set_columns", "list_price")
        & (old > 0)
        & (money_div(F.abs(new - old), old) > F.lit(threshold).cast("decimal(19,4)"))
    )
    sensitive = is_update & (F.col("table_name") == CUSTOMER_TABLE) & F.array_contains("set_columns", watched)
    return with_action(feed).withColumns({
        "is_delete": F.col("action_type") == "DELETE",
        "is_sensitive": F.coalesce(sensitive, F.lit(False)),
        "is_price_move": F.coalesce(price_moved, F.lit(False)),
    })


def statement_figures(feed: DataFrame, watched: str = "person_id", threshold: str = "0.10") -> DataFrame:
    """Per statement, in one aggregation: table, earliest change time and the number of rows qualifying for each
    alert kind (deletes, sensitive assignments, price moves). Mergeable, so it also serves as streaming state."""
    return with_alert_flags(feed, watched, threshold).groupBy("statement_id").agg(
        F.first("table_name").alias("table_name"),
        F.min("changed_at").alias("raised_at"),
        F.count(F.when(F.col("is_delete"), F.lit(1))).alias("deletes"),
        F.count(F.when(F.col("is_sensitive"), F.lit(1))).alias("sensitive"),
        F.count(F.when(F.col("is_price_move"), F.lit(1))).alias("price_moves"),
    )


def alerts_from_figures(figures: DataFrame, recipients: str | None = None) -> DataFrame:
    """One alert row per statement and alert kind with a qualifying row, from :func:`statement_figures`."""
    table = F.col("table_name")
    kinds = [
        (
            "delete",
            "deletes",
            F.when(table == CUSTOMER_TABLE, F.lit(DELETE_ALERTS[CUSTOMER_TABLE][0])).otherwise(
                F.lit(DELETE_ALERTS[PRODUCT_TABLE][0])
            ),
            F.when(table == CUSTOMER_TABLE, F.lit(DELETE_ALERTS[CUSTOMER_TABLE][1])).otherwise(
                F.lit(DELETE_ALERTS[PRODUCT_TABLE][1])
            ),
        ),
        ("sensitive_update", "sensitive", F.lit(SENSITIVE_ALERT[0]), F.lit(SENSITIVE_ALERT[1])),
        ("price_change", "price_moves", F.lit(PRICE_ALERT[0]), F.lit(PRICE_ALERT[1])),
    ]
    # One row per statement and kind, from a single pass over the figures.
    exploded = figures.select(
        "table_name",
        "statement_id",
        "raised_at",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(kind).alias("alert_type"), subject.alias("subject"), body.alias("body"),
                             F.col(count_col).cast("long").alias("row_count"))
                    for kind, count_col, subject, body in kinds
                ]
            )
        ).alias("__a"),
    ).filter(F.col("__a.row_count") > 0)
    out = exploded.select(
        "table_name",
        "statement_id",
        F.col("__a.alert_type").alias("alert_type"),
        F.col("__a.subject").alias("subject"),
        F.col("__a.body").alias("body"),
        "raised_at",
        F.col("__a.row_count").alias("row_count"),
    )
    if recipients is not None:
        out = out.withColumn("recipients", F.lit(recipients))
    return out


def alert_outbox(feed: DataFrame, recipients: str) -> DataFrame:
    """Every alert as an outgoing message to ``recipients``; one pass over the feed for all alert kinds."""
    return alerts_from_figures(statement_figures(feed), recipients)


def activity_by_actor(feed: DataFrame) -> DataFrame:
    """Per actor, table, action and day: changed rows, statements and distinct changed keys.

    ``feed`` holds one row per ``seq``, so changed rows are a plain count.
    """
    return (
        with_action(feed)
        .groupBy("actor", "table_name", "action_type", F.to_date("changed_at").alias("change_day"))
        .agg(
            F.count(F.lit(1)).alias("rows_changed"),
            F.count_distinct("statement_id").alias("statements"),
            F.count_distinct("record_key").alias("distinct_records"),
        )
    )


def product_price_history(feed: DataFrame) -> DataFrame:
    """Validity intervals of each product's list price.

    A version starts at an insert and at each update whose price differs (NULLs compared as values); it ends at
    the product's next version or delete. Neighbours are found with the skew-safe ordering helper, so a product
    with a very long history does not end up in one task.
    """
    from ledgerlake.operators.sequence import ordered_within_key

    rows = with_action(feed.filter((F.col("table_name") == PRODUCT_TABLE) & F.col("product_id").isNotNull()))
    old = F.col("product_before.list_price")
    new = F.col("product_after.list_price")
    starts =(F.col("action_type") == "INSERT") | ((F.col("action_type") == "UPDATE") & ~new.eqNullSafe(old))
    events = rows.filter(starts | (F.col("action_type") == "DELETE")).select(
        "product_id",
        "seq",
        "changed_at",
        starts.alias("is_start"),
        new.alias("list_price"),
    )
    linked = ordered_within_key(events, ["product_id"], "seq", next_cols=["changed_at"])
    return linked.filter("is_start").select(
        "product_id",
        "seq",
        "list_price",
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
    )
