"""Table upkeep: integrity checks, reconciliation, covering copies, space and fragmentation reports, compaction.

Stored tables are Parquet datasets. A *covering copy* holds a table's key and included columns sorted by key, so a
range filter on the key skips whole files and row groups. Fragmentation measures how much the files' key ranges
overlap: with files ordered by their smallest key, a file is out of order when its smallest key is below the
largest key of any file before it. Compaction rewrites a table into key-ordered, non-overlapping files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import TOTAL
from ledgerlake.sources.tables import ensure_checkpoint_dir, lines_of

# Integrity rules, listed even when clean: (table, rule).
INTEGRITY_RULES = [
    ("order_header", "duplicate_key"),
    ("order_detail", "duplicate_key"),
    ("customer_account", "duplicate_key"),
    ("person", "duplicate_key"),
    ("product", "duplicate_key"),
    ("order_header", "missing_customer"),
    ("order_header", "missing_sales_person"),
    ("order_detail", "missing_order"),
    ("order_detail", "missing_product"),
    ("customer_account", "missing_person"),
    ("customer_account", "no_owner"),
]

# Advice thresholds for fragmentation, in percent.
REBUILD_AT = 30.0
# Tables of no more bytes gain nothing from being rewritten.
LEAST_BYTES = 64 * 1024
REORGANIZE_AT = 10.0


def table_checks(
    df: DataFrame,
    table: str,
    key: str,
    references: list[tuple[str, str, DataFrame, str]] = (),
    conditions: dict[str, Column] | None = None,
) -> DataFrame:
    """Every rule of one table: ``(table_name, rule, violations)`` rows.

    ``duplicate_key`` counts key values held by more than one row; every other rule counts the distinct keys with an
    offending row. ``references`` are ``(rule, column, referenced table, referenced column)``: a row offends when its
    non-null column is absent from the referenced table. ``conditions`` map a rule to a row predicate.
    """
    conditions = conditions or {}
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.max(F.coalesce(cond, F.lit(False)).cast("int")).alias(f"__bad_{rule}") for rule, cond in conditions.items()],
    )
    totals = per_key.agg(
        F.count(F.when(F.col("__rows") > 1, F.lit(1))).alias("duplicate_key"),
        *[F.count(F.when(F.col(f"__bad_{rule}") == 1, F.lit(1))).alias(rule) for rule in conditions],
    )
    rules = ["duplicate_key", *conditions]
    pairs = ", ".join(f"'{rule}', `{rule}`" for rule in rules)
    found = totals.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, violations)")
    for rule, col, ref, ref_col in references:
        found = found.unionByName(_missing(df, key, col, ref, ref_col).select(F.lit(rule).alias("rule"), "violations"))
    return found.select(F.lit(table).alias("table_name"), "rule", F.col("violations").cast("long"))


def _missing(df: DataFrame, key: str, col: str, ref: DataFrame, ref_col: str) -> DataFrame:
    """Number of keys of ``df`` whose ``col`` names nothing in ``ref``.

    Distinct values are looked up, not rows, so a value that very many rows share costs no more than another. Only rows
    with an absent value, normally few, are then counted.
    """
    named = df.select(F.col(key).alias("__key"), F.col(col).alias("__value")).filter("__value is not null")
    absent = named.select("__value").distinct().join(ref.select(F.col(ref_col).alias("__value")), "__value", "left_anti")
    return named.join(absent, "__value", "left_semi").agg(F.count_distinct("__key").alias("violations"))


def integrity_check(
    headers: DataFrame,
    lines: DataFrame,
    accounts: DataFrame,
    people: DataFrame,
    products: DataFrame,
    sales_people: DataFrame,
) -> DataFrame:
    """One row per rule in :data:`INTEGRITY_RULES` with the number of distinct offending keys.

    ``missing_*`` rules count offending rows' keys: orders, lines or accounts whose reference is absent.
    """
    checks = [
        table_checks(
            headers,
            "order_header",
            "sales_order_id",
            [
                ("missing_customer", "customer_id", accounts, "customer_id"),
                ("missing_sales_person", "sales_person_id", sales_people, "business_entity_id"),
            ],
        ),
        table_checks(
            lines,
            "order_detail",
            "sales_order_detail_id",
            [
                ("missing_order", "sales_order_id", headers, "sales_order_id"),
                ("missing_product", "product_id", products, "product_id"),
            ],
        ),
        table_checks(
            accounts,
            "customer_account",
            "customer_id",
            [("missing_person", "person_id", people, "business_entity_id")],
            {"no_owner": F.col("person_id").isNull() & F.col("store_id").isNull()},
        ),
        table_checks(people, "person", "business_entity_id"),
        table_checks(products, "product", "product_id"),
    ]
    found = checks[0]
    for part in checks[1:]:
        found = found.unionByName(part)
    # Listed in the fixed rule order; a small literal table of the rules drives the order and keeps every rule.
    order = found.sparkSession.createDataFrame(
        [(t, r, i) for i, (t, r) in enumerate(INTEGRITY_RULES)], "table_name string, rule string, __pos int"
    )
    return (
        F.broadcast(order)
        .join(found, ["table_name", "rule"], "left")
        .orderBy("__pos")
        .select("table_name", "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))
    )


def orphan_orders(headers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orders whose customer id matches no account."""
    return headers.join(accounts.select("customer_id"), "customer_id", "left_anti").select(
        "sales_order_id", "customer_id", "order_date", "total_due"
    )


def order_total_reconciliation(headers: DataFrame, lines: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Orders with lines whose sub-total differs from the sum of their line totals by more than ``tolerance``."""
    sums = lines_of(headers, lines).groupBy("sales_order_id").agg(
        F.sum("line_total").cast(TOTAL).alias("lines_total"), F.count(F.lit(1)).alias("line_count")
    )
    joined = headers.select("sales_order_id", "sub_total").join(sums, "sales_order_id", "inner")
    difference = (F.col("sub_total") - F.col("lines_total")).cast(TOTAL)
    return joined.select(
        "sales_order_id", "sub_total", "lines_total", difference.alias("difference"), "line_count"
    ).filter(F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(19,4)"))


# Covering copies: name -> (sort keys, included columns). Each sort key ends in the row's unique id, so range
# partitioning can split a key value held by very many rows (a store account's orders, orders without a rep).
COVERING_COPIES = {
    "orders_by_date": (["order_day", "order_date", "sales_order_id"], ["customer_id", "total_due"]),
    "products_by_name_price": (["name", "list_price", "product_id"], ["standard_cost", "product_subcategory_id"]),
    "orders_by_rep_date": (["sales_person_id", "order_date", "sales_order_id"], ["total_due"]),
    "orders_without_rep": (["order_date", "sales_order_id"], ["total_due"]),
    "orders_by_customer": (["customer_id", "sales_order_id"], ["order_date", "total_due"]),
}
# These serve reports by key, not ranges: they are kept in buckets by their first key, so that grouping moves nothing.
BUCKETED_COPIES = {"orders_by_rep_date", "orders_by_customer"}


def covering_copy(df: DataFrame, keys: list[str], include: list[str], files: int | None = None) -> DataFrame:
    """Key and included columns, range-partitioned and sorted by key so each file holds one key range."""
    cols = list(dict.fromkeys(keys + include))
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.select(*cols).repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def file_stats(df: DataFrame, key: str) -> DataFrame:
    """Per stored file: path, rows, size in bytes, and the smallest and largest key."""
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col(key).alias("__key"),
    ).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("file_size").alias("bytes"),
        F.min("__key").alias("min_key"),
        F.max("__key").alias("max_key"),
    )


def table_size_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and megabytes per stored file and per table (``file_path`` NULL on the table's total row)."""
    parts = []
    for name, df in tables.items():
        per_file = df.select(
            F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
        ).groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes"))
        per_file = per_file.withColumn("table_name", F.lit(name))
        parts.append(per_file)
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    # One row per file, used for both the file rows and the table totals; materialised once without holding cache.
    ensure_checkpoint_dir(files.sparkSession)
    files = files.checkpoint(eager=True)
    totals = files.groupBy("table_name").agg(
        F.lit(None).cast("string").alias("file_path"), F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")
    )
    both = files.select("table_name", "file_path", "rows", "bytes").unionByName(
        totals.select("table_name", "file_path", "rows", "bytes")
    )
    return both.select(
        "table_name",
        "file_path",
        F.col("rows").cast("long").alias("row_count"),
        F.round(F.col("bytes") / F.lit(1024.0 * 1024.0), 3).alias("size_mb"),
    )


def fragmentation(stats: DataFrame) -> DataFrame:
    """Share of files (in percent) whose smallest key is below the largest key of an earlier file, files being
    ordered by ``(min_key, file_path)``; plus the advice. The window runs over one row per file."""
    w = Window.orderBy("min_key", "file_path").rowsBetween(Window.unboundedPreceding, -1)
    flagged = stats.withColumn("__prior_max", F.max("max_key").over(w)).withColumn(
        "__overlaps", F.coalesce(F.col("min_key") < F.col("__prior_max"), F.lit(False))
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum(F.col("rows")).alias("row_count"),
        F.sum("bytes").alias("byte_count"),
        F.count(F.when(F.col("__overlaps"), F.lit(1))).alias("overlapping_files"),
    ).withColumn("fragmentation_pct", F.round(F.col("overlapping_files") * 100.0 / F.col("file_count"), 2))


def overlap_span(stats: DataFrame) -> dict:
    """The smallest key range ``{lo, hi}`` holding every file that overlaps another file.

    With files ordered by ``(min_key, file_path)``, a file overlaps an earlier one when its smallest key is below
    the largest key before it, and a later one when its largest key is above the smallest key after it.
    """
    before = Window.orderBy("min_key", "file_path").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("min_key", "file_path").rowsBetween(1, Window.unboundedFollowing)
    flagged = stats.withColumn("__prior_max", F.max("max_key").over(before)).withColumn(
        "__next_min", F.min("min_key").over(after)
    )
    overlapping = flagged.filter(
        F.coalesce(F.col("min_key") < F.col("__prior_max"), F.lit(False))
        | F.coalesce(F.col("max_key") > F.col("__next_min"), F.lit(False))
    )
    row = overlapping.agg(F.min("min_key").alias("lo"), F.max("max_key").alias("hi")).first()
    return {"lo": row["lo"], "hi": row["hi"]}


def advice(pct: float, rebuild_at: float = REBUILD_AT, reorganize_at: float = REORGANIZE_AT) -> str:
    if pct >= rebuild_at:
        return "rebuild"
    if pct >= reorganize_at:
        return "reorganize"
    return "none"


def fragmentation_report(tables: dict[str, tuple[DataFrame, str]], least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Per table (DataFrame, key column): files, overlapping files, fragmentation and advice, which is ``none`` for
    tables of no more than ``least_bytes``."""
    parts = []
    for name, (df, key) in tables.items():
        frag = fragmentation(file_stats(df, key)).withColumn("table_name", F.lit(name)).withColumn(
            "key_column", F.lit(key)
        )
        parts.append(frag)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    pct = F.col("fragmentation_pct")
    return out.select(
        "table_name",
        "key_column",
        F.col("file_count").cast("long"),
        F.col("row_count").cast("long"),
        F.col("overlapping_files").cast("long"),
        pct.cast("double").alias("fragmentation_pct"),
        F.when(F.col("byte_count") <= least_bytes, F.lit("none"))
        .when(pct >= REBUILD_AT, F.lit("rebuild"))
        .when(pct >= REORGANIZE_AT, F.lit("reorganize"))
        .otherwise(F.lit("none"))
        .alias("advice"),
    )


def compacted(df: DataFrame, key: list[str], files: int | None = None) -> DataFrame:
    """Every row, range-partitioned by key and sorted within each file, so file key ranges do not overlap."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartitionByRange(n, *key).sortWithinPartitions(*key)
