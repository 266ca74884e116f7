"""Data-management jobs: onboarding, price changes, archival and purge, order loading and a quick table look.

Jobs that change tables write every new table version, rejected requests and emitted change rows into a run folder
of their own, and finish by writing a ``_COMMITTED`` manifest that names them. Readers switch to the new versions
only through that manifest, so a failed run leaves the previous state in force.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import parse_ts, ts_lit
from ledgerlake.operators import customers, pricing
from ledgerlake.operators.changes import CUSTOMER_TABLE, PRODUCT_TABLE
from ledgerlake.operators.sequence import ordered_within_key
from ledgerlake.sources.schemas import (
    CHANGE_FEED,
    CUSTOMER_ACCOUNT,
    CUSTOMER_ARCHIVE,
    ORDER_DETAIL,
    ORDER_HEADER,
    PERSON,
    PRODUCT,
)
from ledgerlake.sources.tables import (
    ensure_checkpoint_dir,
    new_run_dir,
    path_exists,
    read_path,
    read_table,
    require_columns,
    table_path,
    write_marker,
    write_table,
)


def _commit(spark: SparkSession, run: str, written: dict[str, str], figures: dict | None = None) -> None:
    write_marker(spark, f"{run}/_COMMITTED", json.dumps({"tables": written, "figures": figures or {}}, default=str))


def _scalars(df: DataFrame, **aggs) -> dict:
    row = df.agg(*[expr.alias(name) for name, expr in aggs.items()]).first()
    return {name: row[name] for name in aggs}


def _change_rows(rows: DataFrame, first_seq: int, order_col: str, one_statement: bool = False) -> DataFrame:
    """Give emitted change rows new sequence numbers above ``first_seq``, and one statement each or together."""
    base = rows.agg(F.min(order_col)).first()[0] or 0
    seq = (F.lit(first_seq) + F.col(order_col) - F.lit(base) + F.lit(1)).cast("long")
    return rows.withColumn("seq", seq).withColumn("statement_id", F.lit(first_seq + 1).cast("long") if one_statement else seq).select(*CHANGE_FEED.fieldNames())


def validate_customer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboarding requests checked in request order: accepted, or the first rule broken."""
    requests = customers.cut_requests(read_table(spark, data_dir, "customer_request"))
    validated = customers.validate_customers(
        requests, read_table(spark, data_dir, "person"), read_table(spark, data_dir, "state_province")
    )
    return validated.select("request_id", "status", "reason", "state_province_id")


def onboard_customers(
    spark: SparkSession, data_dir: str, actor: str = "etl", out_dir: str | None = None
) -> DataFrame:
    """Create a person and an individual account for each accepted onboarding request; returns their profiles.

    Writes new ``person`` and ``customer_account`` versions (old rows plus new), the rejected requests with reasons
    and INSERT change rows for the new customers, then the commit manifest.
    """
    people = read_table(spark, data_dir, "person")
    accounts = read_table(spark, data_dir, "customer_account")
    requests = customers.cut_requests(read_table(spark, data_dir, "customer_request"))
    validated = customers.validate_customers(requests, people, read_table(spark, data_dir, "state_province"))
    run = new_run_dir(spark, "onboard_customers", out_dir)
    write_table(validated, f"{run}/_validated")
    validated = spark.read.parquet(f"{run}/_validated")

    limits = _scalars(people, max_person=F.max("business_entity_id"))
    limits |= _scalars(accounts, max_customer=F.max("customer_id"), max_named=F.max("person_id"))
    limits |= _scalars(validated, min_request=F.min("request_id"))
    onboarded = customers.onboarding_rows(
        validated, max(limits["max_person"] or 0, limits["max_named"] or 0), limits["max_customer"] or 0, limits["min_request"] or 0
    )
    new_people = customers.new_person_rows(onboarded)
    new_accounts = customers.new_account_rows(onboarded)
    write_table(people.unionByName(new_people), f"{run}/person")
    write_table(accounts.unionByName(new_accounts), f"{run}/customer_account")
    write_table(
        validated.filter(F.col("status") == "rejected").select("request_id", "reason", *customers.FIELD_LIMITS),
        f"{run}/rejected_requests",
    )
    feed_max = read_table(spark, data_dir, "change_feed").agg(F.max("seq")).first()[0] or 0
    inserts = new_accounts.select(
        F.col("customer_id").alias("__order"),
        F.lit(CUSTOMER_TABLE).alias("table_name"),
        F.lit(actor).alias("actor"),
        F.col("modified_date").alias("changed_at"),
        F.array(*[F.lit(c) for c in ["customer_id", "person_id", "store_id", "territory_id", "account_number", "modified_date"]]).alias(
            "set_columns"
        ),
        "customer_id",
        F.lit(None).cast("long").alias("product_id"),
        F.lit(None).cast(CHANGE_FEED["customer_before"].dataType).alias("customer_before"),
        F.struct(
            "customer_id", "person_id", "store_id", "territory_id", "account_number", "modified_date"
        ).cast(CHANGE_FEED["customer_after"].dataType).alias("customer_after"),
        F.lit(None).cast(CHANGE_FEED["product_before"].dataType).alias("product_before"),
        F.lit(None).cast(CHANGE_FEED["product_after"].dataType).alias("product_after"),
    )
    write_table(_change_rows(inserts, feed_max, "__order"), f"{run}/change_rows")
    _commit(
        spark,
        run,
        {"person": f"{run}/person", "customer_account": f"{run}/customer_account", "change_rows": f"{run}/change_rows"},
    )
    fresh_ids = onboarded.select("request_id", "customer_id")
    written_people = read_path(spark, f"{run}/person", PERSON)
    written_accounts = read_path(spark, f"{run}/customer_account", CUSTOMER_ACCOUNT)
    return (
        fresh_ids.join(written_accounts.select("customer_id", "person_id"), "customer_id")
        .join(written_people.withColumnRenamed("business_entity_id", "person_id"), "person_id")
        .select(
            "request_id",
            "customer_id",
            "person_id",
            "first_name",
            "last_name",
            "email_address",
            F.col("phone_number").alias("phone"),
            "address_line1",
            "city",
            "state_province_id",
            "postal_code",
        )
    )


def validate_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = pricing.validate_prices(read_table(spark, data_dir, "price_request"), read_table(spark, data_dir, "product"))
    return validated.select("request_id", "status", "reason", "product_id", "old_price", "new_price")


def update_product_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply accepted price requests in request order; writes the new product version, one UPDATE change statement
    per accepted request and the rejected requests. Returns the accepted changes."""
    products = read_table(spark, data_dir, "product")
    requests = read_table(spark, data_dir, "price_request")
    run = new_run_dir(spark, "update_product_prices", out_dir)
    write_table(pricing.validate_prices(requests, products), f"{run}/_validated")
    validated = spark.read.parquet(f"{run}/_validated")
    changes = pricing.accepted_changes(validated, products)
    write_table(changes, f"{run}/price_changes")
    changes = spark.read.parquet(f"{run}/price_changes")
    write_table(pricing.apply_prices(products, changes), f"{run}/product")
    write_table(validated.filter(F.col("status") == "rejected"), f"{run}/rejected_requests")

    before = products.select(
        "product_id",
        F.struct("product_id", "name", "list_price", "standard_cost", "product_subcategory_id", "modified_date").alias(
            "img"
        ),
    )
    actors = requests.select("request_id", "requested_by")
    feed_max = read_table(spark, data_dir, "change_feed").agg(F.max("seq")).first()[0] or 0
    # A product's row before a change is the row after the accepted change before it.
    earlier = ordered_within_key(changes, ["product_id"], "request_id", prev_cols=["modified_date"])
    updates = earlier.join(before, "product_id").join(actors, "request_id").select(
        F.col("request_id").alias("__order"),
        F.lit(PRODUCT_TABLE).alias("table_name"),
        F.col("requested_by").alias("actor"),
        F.col("modified_date").alias("changed_at"),
        F.array(F.lit("list_price"), F.lit("modified_date")).alias("set_columns"),
        F.lit(None).cast("long").alias("customer_id"),
        "product_id",
        F.lit(None).cast(CHANGE_FEED["customer_before"].dataType).alias("customer_before"),
        F.lit(None).cast(CHANGE_FEED["customer_after"].dataType).alias("customer_after"),
        F.col("img")
        .withField("list_price", F.col("old_list_price"))
        .withField("modified_date", F.coalesce("prev_modified_date", "img.modified_date"))
        .alias("product_before"),
        F.col("img")
        .withField("list_price", F.col("new_list_price"))
        .withField("modified_date", F.col("modified_date"))
        .alias("product_after"),
    )
    write_table(_change_rows(updates, feed_max, "__order"), f"{run}/change_rows")
    _commit(spark, run, {"product": f"{run}/product", "change_rows": f"{run}/change_rows"})
    return changes


def _archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    if not path_exists(spark, archive_dir):
        write_table(spark.createDataFrame([], CUSTOMER_ARCHIVE), archive_dir)
    return read_path(spark, archive_dir, CUSTOMER_ARCHIVE)


def archive_inactive_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-07-01 00:00",
    months: int = 36,
    actor: str = "etl",
    archive_dir: str | None = None,
    preview: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Archive inactive customers, then remove every archived customer from a new customer table version.

    With ``preview=True`` nothing is written and the rows that would be archived are returned. Counts of archived
    and deleted customers, and DELETE change rows for the deleted ones, are written with the commit manifest.
    """
    if preview is None:
        raise ValueError("preview must be True or False")
    accounts = read_table(spark, data_dir, "customer_account")
    headers = read_table(spark, data_dir, "order_header")
    if preview:
        return customers.archive_rows(accounts, headers, as_of, months, actor)
    run = new_run_dir(spark, "archive_inactive_customers", out_dir)
    target = archive_dir or f"{run}/customer_archive"
    existing = _archive(spark, target)
    max_id = existing.agg(F.max("archive_id")).first()[0] or 0
    rows = customers.archive_rows(accounts, headers, as_of, months, actor, max_id)
    write_table(rows, f"{run}/_appended")
    appended = read_path(spark, f"{run}/_appended", CUSTOMER_ARCHIVE)
    appended.write.mode("append").parquet(target)
    archive = read_path(spark, target, CUSTOMER_ARCHIVE)
    write_table(customers.purge_archived(accounts, archive), f"{run}/customer_account")
    ensure_checkpoint_dir(spark)
    # Numbered and written from one materialised copy, so the accounts are matched against the archive once.
    deleted = customers.deleted_accounts(accounts, archive).checkpoint(eager=True)
    feed_max = read_table(spark, data_dir, "change_feed").agg(F.max("seq")).first()[0] or 0
    deletes = deleted.select(
        F.col("customer_id").alias("__order"),
        F.lit(CUSTOMER_TABLE).alias("table_name"),
        F.lit(actor).alias("actor"),
        ts_lit(parse_ts(as_of)).alias("changed_at"),
        F.array().cast("array<string>").alias("set_columns"),
        "customer_id",
        F.lit(None).cast("long").alias("product_id"),
        F.struct("customer_id", "person_id", "store_id", "territory_id", "account_number", "modified_date")
        .cast(CHANGE_FEED["customer_before"].dataType)
        .alias("customer_before"),
        F.lit(None).cast(CHANGE_FEED["customer_after"].dataType).alias("customer_after"),
        F.lit(None).cast(CHANGE_FEED["product_before"].dataType).alias("product_before"),
        F.lit(None).cast(CHANGE_FEED["product_after"].dataType).alias("product_after"),
    )
    write_table(_change_rows(deletes, feed_max, "__order", one_statement=True), f"{run}/change_rows")
    figures = {
        "customers_archived": appended.count(),
        "customers_deleted": read_path(spark, f"{run}/change_rows", CHANGE_FEED).count(),
    }
    _commit(
        spark,
        run,
        {"customer_archive": target, "customer_account": f"{run}/customer_account", "change_rows": f"{run}/change_rows"},
        figures,
    )
    return appended


def purge_archived_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-07-01 00:00",
    months: int = 36,
    archive_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Accounts that survive removing every customer found anywhere in the archive.

    The archive is ``archive_dir`` when given, else the rows archival appends for ``as_of`` and ``months``. The
    surviving table is written as a new version and the number of deleted customers recorded with it.
    """
    accounts = read_table(spark, data_dir, "customer_account")
    run = new_run_dir(spark, "purge_archived_customers", out_dir)
    if archive_dir:
        archive = read_path(spark, archive_dir, CUSTOMER_ARCHIVE)
    else:
        # Written once, so the purge and the deleted count read the archive instead of deriving it twice.
        rows = customers.archive_rows(accounts, read_table(spark, data_dir, "order_header"), as_of, months, "etl")
        write_table(rows, f"{run}/customer_archive")
        archive = read_path(spark, f"{run}/customer_archive", CUSTOMER_ARCHIVE)
    write_table(customers.purge_archived(accounts, archive), f"{run}/customer_account")
    survivors = read_path(spark, f"{run}/customer_account", CUSTOMER_ACCOUNT)
    deleted = customers.deleted_accounts(accounts, archive).count()
    _commit(spark, run, {"customer_account": f"{run}/customer_account"}, {"customers_deleted": deleted})
    return survivors


def load_sales_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw headers and lines with declared schemas, drop repeated deliveries, quarantine lines without a
    header, and write clean tables with a load log of rows read, kept and dropped per table.

    Returns the clean headers with ``line_count`` and ``lines_total`` of their clean lines.
    """
    run = new_run_dir(spark, "load_sales_orders", out_dir)
    for name, schema in (("order_header", ORDER_HEADER), ("order_detail", ORDER_DETAIL)):
        require_columns(spark, table_path(data_dir, name), schema)

    def raw(name: str, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(table_path(data_dir, name))

    headers = raw("order_header", ORDER_HEADER).dropDuplicates(["sales_order_id"])
    write_table(headers, f"{run}/order_header")
    clean_headers = read_path(spark, f"{run}/order_header", ORDER_HEADER)
    header_ids = clean_headers.select("sales_order_id")
    lines = raw("order_detail", ORDER_DETAIL).dropDuplicates(["sales_order_detail_id"])
    # One pass over the lines writes both outcomes: status=loaded holds the clean table, status=quarantined the
    # lines whose order is unknown.
    status = F.when(F.col("__known"), F.lit("loaded")).otherwise(F.lit("quarantined"))
    flagged = lines.join(header_ids.withColumn("__known", F.lit(True)), "sales_order_id", "left")
    flagged.select(*ORDER_DETAIL.fieldNames(), F.coalesce(status, F.lit("quarantined")).alias("status")).write.partitionBy(
        "status"
    ).parquet(f"{run}/order_detail_by_status")
    clean_path = f"{run}/order_detail_by_status/status=loaded"
    quarantine_path = f"{run}/order_detail_by_status/status=quarantined"
    clean_lines = (
        read_path(spark, clean_path, ORDER_DETAIL)
        if path_exists(spark, clean_path)
        else spark.createDataFrame([], ORDER_DETAIL)
    )
    quarantined = (
        read_path(spark, quarantine_path, ORDER_DETAIL)
        if path_exists(spark, quarantine_path)
        else spark.createDataFrame([], ORDER_DETAIL)
    )

    # Counting Parquet rows reads no column data, so the load log costs little beyond the writes.
    log = [
        ("order_header", raw("order_header", ORDER_HEADER).count(), clean_headers.count(), 0),
        ("order_detail", raw("order_detail", ORDER_DETAIL).count(), clean_lines.count(), quarantined.count()),
    ]
    log_df = spark.createDataFrame(
        [(t, r, k, r - k - q, q) for t, r, k, q in log],
        "table_name string, rows_read long, rows_kept long, repeats_dropped long, rows_quarantined long",
    )
    write_table(log_df.coalesce(1), f"{run}/load_log")
    _commit(
        spark,
        run,
        {
            "order_header": f"{run}/order_header",
            "order_detail": clean_path,
            "order_detail_quarantine": quarantine_path,
            "load_log": f"{run}/load_log",
        },
    )
    per_order = clean_lines.groupBy("sales_order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_total").cast("decimal(29,4)").alias("lines_total")
    )
    return clean_headers.join(per_order, "sales_order_id", "left").select(
        *ORDER_HEADER.fieldNames(),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        F.coalesce(F.col("lines_total"), F.lit(0)).cast("decimal(29,4)").alias("lines_total"),
    )


def table_peek(spark: SparkSession, data_dir: str, table: str = "product", n: int = 5) -> DataFrame:
    """Any ``n`` rows of a table: a quick look, read from as few files as needed."""
    return read_table(spark, data_dir, table, PRODUCT if table == "product" else None).limit(n)


# DuckDB statements of the same results, used by the tests.
_CUSTOMER_CHECKS = """
r AS (SELECT request_id, substr(first_name, 1, 50) AS fn, substr(last_name, 1, 50) AS ln,
             substr(email_address, 1, 50) AS em, substr(address_line1, 1, 60) AS ad,
             substr(state_province, 1, 50) AS st, coalesce(substr(country_region, 1, 3), 'US') AS co
      FROM customer_request),
sp AS (SELECT lower(rtrim(name)) AS sk, lower(rtrim(country_region_code)) AS ck, min(state_province_id) AS sid
       FROM state_province GROUP BY 1, 2),
pe AS (SELECT DISTINCT lower(rtrim(email_address)) AS ek FROM person WHERE email_address IS NOT NULL),
x AS (SELECT r.request_id, sp.sid, lower(rtrim(r.em)) AS ek,
             fn IS NULL OR rtrim(fn) = '' AS f1, ln IS NULL OR rtrim(ln) = '' AS f2,
             em IS NULL OR rtrim(em) = '' OR NOT (em LIKE '%@%.%') AS f3,
             ad IS NULL OR rtrim(ad) = '' AS f5, sp.sid IS NULL AS f6, pe.ek IS NOT NULL AS held
      FROM r LEFT JOIN sp ON sp.sk = lower(rtrim(r.st)) AND sp.ck = lower(rtrim(r.co))
             LEFT JOIN pe ON pe.ek = lower(rtrim(r.em))),
w AS (SELECT ek, min(request_id) AS win FROM x
      WHERE NOT (f1 OR f2 OR f3 OR held OR f5 OR f6) GROUP BY 1),
v AS (SELECT x.request_id, x.sid,
             CASE WHEN f1 THEN 'blank_first_name' WHEN f2 THEN 'blank_last_name' WHEN f3 THEN 'invalid_email'
                  WHEN held OR (w.win IS NOT NULL AND w.win < x.request_id) THEN 'email_in_use'
                  WHEN f5 THEN 'blank_address' WHEN f6 THEN 'unknown_state' END AS reason
      FROM x LEFT JOIN w ON w.ek = x.ek)
"""

VALIDATE_CUSTOMER_REQUESTS_SQL = f"""
WITH {_CUSTOMER_CHECKS}
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       sid AS state_province_id
FROM v
"""

_PRICE_CHECKS = """
names AS (SELECT lower(rtrim(name)) AS nk, min(product_id) AS pid FROM product GROUP BY 1),
x AS (SELECT q.request_id, q.requested_at, q.product_id AS given, q.product_name, q.new_price,
             CASE WHEN q.product_id IS NOT NULL THEN p.product_id ELSE n.pid END AS rid,
             q.product_id IS NULL AND (q.product_name IS NULL OR rtrim(q.product_name) = '') AS f1,
             q.new_price IS NULL OR q.new_price < 0 AS f2
      FROM price_request q
      LEFT JOIN product p ON p.product_id = q.product_id
      LEFT JOIN names n ON n.nk = lower(rtrim(substr(q.product_name, 1, 50)))),
e AS (SELECT x.request_id,
             coalesce(lag(new_price) OVER (PARTITION BY rid ORDER BY request_id), p.list_price) AS old_price
      FROM x JOIN product p ON p.product_id = x.rid WHERE NOT f1 AND NOT f2),
v AS (SELECT x.*, e.old_price,
             CASE WHEN f1 THEN 'no_product' WHEN f2 THEN 'invalid_price' WHEN rid IS NULL THEN 'product_not_found'
                  WHEN new_price = e.old_price THEN 'price_unchanged' END AS reason
      FROM x LEFT JOIN e USING (request_id))
"""

VALIDATE_PRICE_REQUESTS_SQL = f"""
WITH {_PRICE_CHECKS}
SELECT request_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN f1 THEN NULL ELSE rid END AS product_id, old_price, new_price
FROM v
"""

UPDATE_PRODUCT_PRICES_SQL = f"""
WITH {_PRICE_CHECKS}
SELECT v.request_id, v.rid AS product_id, p.name, v.old_price AS old_list_price, v.new_price AS new_list_price,
       v.requested_at AS modified_date
FROM v JOIN product p ON p.product_id = v.rid
WHERE v.reason IS NULL
"""

PURGE_ARCHIVED_CUSTOMERS_SQL = """
WITH last AS (SELECT customer_id, max(order_date) AS l FROM order_header GROUP BY 1)
SELECT c.* FROM customer_account c LEFT JOIN last USING (customer_id)
WHERE last.l >= TIMESTAMP '2022-07-01'
"""

LOAD_SALES_ORDERS_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_header),
     d AS (SELECT DISTINCT * FROM order_detail),
     s AS (SELECT sales_order_id, count(*) AS n, sum(line_total) AS t FROM d GROUP BY 1)
SELECT h.*, CAST(coalesce(s.n, 0) AS BIGINT) AS line_count, CAST(coalesce(s.t, 0) AS DECIMAL(29,4)) AS lines_total
FROM h LEFT JOIN s USING (sales_order_id)
"""

ORACLE_SQL = {
    "validate_customer_requests": VALIDATE_CUSTOMER_REQUESTS_SQL,
    "validate_price_requests": VALIDATE_PRICE_REQUESTS_SQL,
    "update_product_prices": UPDATE_PRODUCT_PRICES_SQL,
    "purge_archived_customers": PURGE_ARCHIVED_CUSTOMERS_SQL,
    "load_sales_orders": LOAD_SALES_ORDERS_SQL,
}
