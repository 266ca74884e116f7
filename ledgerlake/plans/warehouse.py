"""Jobs that write whole databases for others: a sales star schema and a masked copy for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.masking import masked_people
from ledgerlake.operators.warehouse import as_they_stood, dimension_versions
from ledgerlake.sources.schemas import PERSON
from ledgerlake.sources.tables import new_run_dir, read_clean, read_path, read_table, write_table


def build_sales_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a sales star schema and return its order lines with territory, price and cost as they stood at order time.

    ``customer_versions`` and ``product_versions`` hold every version of each customer and product. ``order_lines`` is split
    into the lines of known orders (``orphan=false``) and the quarantined lines without an order (``orphan=true``).
    """
    run = new_run_dir(spark, "sales_warehouse", out_dir)
    feed = read_clean(spark, data_dir, "change_feed")
    customers = dimension_versions(read_table(spark, data_dir, "customer_account"), feed, "customer_id", ["person_id", "store_id", "territory_id", "account_number"])
    products = dimension_versions(read_table(spark, data_dir, "product"), feed, "product_id", ["name", "list_price", "standard_cost", "product_subcategory_id"])
    for name, versions in (("customer_versions", customers), ("product_versions", products)):
        write_table(versions, f"{run}/{name}")

    orders = read_clean(spark, data_dir, "order_header").select("sales_order_id", "order_date", "customer_id")
    placed = as_they_stood(
        orders, spark.read.parquet(f"{run}/customer_versions"), "customer_id", "order_date", {"customer_territory_id": "territory_id"}
    )
    # Lines move once: the join deals them by order, and repeats are removed where they then lie.
    lines = read_table(spark, data_dir, "order_detail").join(placed, "sales_order_id", "left").dropDuplicates(["sales_order_id", "sales_order_detail_id"])
    priced = {c: c for c in ("list_price", "standard_cost", "product_subcategory_id")}
    facts = as_they_stood(lines, spark.read.parquet(f"{run}/product_versions"), "product_id", "order_date", priced)
    facts.withColumn("orphan", F.col("order_date").isNull()).write.partitionBy("orphan").parquet(f"{run}/order_lines")
    return spark.read.parquet(f"{run}/order_lines").filter("orphan = 'false'").select(
        "sales_order_detail_id", "sales_order_id", "order_date", "customer_id", "product_id", "order_qty", "line_total",
        "customer_territory_id", *priced,
    )


def masked_test_copy(spark: SparkSession, data_dir: str, secret: str = "test-secret", out_dir: str | None = None) -> DataFrame:
    """Write persons without real names or contacts, and customer accounts that still lead to them; returns the persons.

    The same ``secret`` gives the same masks in every run. Whoever knows it can test guesses of a contact, so give a
    copy that leaves the team a secret of its own. The live tables are only read.
    """
    run = new_run_dir(spark, "masked_test_copy", out_dir)
    write_table(masked_people(read_table(spark, data_dir, "person"), secret), f"{run}/person_masked")
    write_table(read_table(spark, data_dir, "customer_account"), f"{run}/customer_account_masked")
    return read_path(spark, f"{run}/person_masked", PERSON).select(
        "business_entity_id", "person_type", "first_name", "middle_name", "last_name", "email_address", "phone_number",
        "address_line1", "city", "state_province_id", "postal_code",
    )


# DuckDB statement of the same result, used by the tests.
BUILD_SALES_WAREHOUSE_SQL = """
WITH f AS (SELECT *, coalesce(customer_id, customer_after.customer_id, customer_before.customer_id) AS c,
                  coalesce(product_id, product_after.product_id, product_before.product_id) AS p
           FROM change_feed QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
     h AS (SELECT DISTINCT sales_order_id, order_date, customer_id FROM order_header),
     l AS (SELECT DISTINCT h.order_date, h.customer_id, d.* FROM order_detail d JOIN h USING (sales_order_id)),
     cs AS (SELECT h.sales_order_id, arg_max(struct_pack(img := customer_after), seq) AS s
            FROM h JOIN f ON f.c = h.customer_id AND changed_at <= order_date WHERE table_name = 'Sales.Customer' GROUP BY 1),
     ps AS (SELECT l.sales_order_detail_id, arg_max(struct_pack(img := product_after), seq) AS s
            FROM l JOIN f ON f.p = l.product_id AND changed_at <= order_date WHERE table_name = 'Production.Product' GROUP BY 1)
SELECT l.sales_order_detail_id, l.sales_order_id, l.order_date, l.customer_id, l.product_id, l.order_qty, l.line_total,
       CASE WHEN cs.s IS NULL THEN c.territory_id ELSE cs.s.img.territory_id END AS customer_territory_id,
       CASE WHEN ps.s IS NULL THEN p.list_price ELSE ps.s.img.list_price END AS list_price,
       CASE WHEN ps.s IS NULL THEN p.standard_cost ELSE ps.s.img.standard_cost END AS standard_cost,
       CASE WHEN ps.s IS NULL THEN p.product_subcategory_id ELSE ps.s.img.product_subcategory_id END AS product_subcategory_id
FROM l LEFT JOIN cs USING (sales_order_id) LEFT JOIN ps USING (sales_order_detail_id)
LEFT JOIN customer_account c ON c.customer_id = l.customer_id LEFT JOIN product p ON p.product_id = l.product_id
"""

ORACLE_SQL = {"build_sales_warehouse": BUILD_SALES_WAREHOUSE_SQL}
