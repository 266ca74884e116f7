"""Cleaning up customers that were entered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.duplicates import move_orders, moved_totals, surviving_accounts
from ledgerlake.operators.identity import identity_groups
from ledgerlake.sources.buckets import buckets_for, read_bucketed, write_bucketed
from ledgerlake.sources.tables import new_run_dir, read_clean, read_table, table_path, write_table


def merge_duplicate_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge accounts of one person into the oldest of them; returns the accounts that went, with what they gave away.

    Writes the remaining accounts (``customer_account.parquet``), all orders under the customers that stay
    (``order_header.parquet``, in buckets by customer) and the list of old and new ids (``merged_customers``). The stored
    tables stay as they are.
    """
    run = new_run_dir(spark, "merge_duplicate_customers", out_dir)
    accounts = read_table(spark, data_dir, "customer_account")
    write_table(surviving_accounts(accounts, identity_groups(read_table(spark, data_dir, "person"))), f"{run}/merged_customers")
    merged = spark.read.parquet(f"{run}/merged_customers")
    write_table(accounts.join(merged, "customer_id", "left_anti").select(*accounts.columns), table_path(run, "customer_account"))
    orders = move_orders(read_clean(spark, data_dir, "order_header"), merged)
    target = table_path(run, "order_header")
    write_bucketed(orders, target, "customer_id", ["sales_order_id"], buckets_for(spark, table_path(data_dir, "order_header")))
    return moved_totals(merged, read_bucketed(spark, target))
