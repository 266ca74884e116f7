"""Declared schemas of the stored tables. Nothing is inferred: a file that does not fit fails the read."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerlake.functions.money import MONEY, TOTAL


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


TS = TimestampNTZType()

ORDER_HEADER = _struct(
    ("sales_order_id", LongType()),
    ("revision_number", IntegerType()),
    ("order_date", TS),
    ("due_date", TS),
    ("ship_date", TS),
    ("status", IntegerType()),
    ("online_order_flag", BooleanType()),
    ("customer_id", LongType()),
    ("sales_person_id", LongType()),
    ("territory_id", IntegerType()),
    ("sub_total", MONEY),
    ("tax_amt", MONEY),
    ("freight", MONEY),
    ("total_due", MONEY),
    ("comment", StringType()),
    ("modified_date", TS),
    ("loaded_at", TS),
)

ORDER_DETAIL = _struct(
    ("sales_order_detail_id", LongType()),
    ("sales_order_id", LongType()),
    ("carrier_tracking_number", StringType()),
    ("order_qty", IntegerType()),
    ("product_id", LongType()),
    ("special_offer_id", IntegerType()),
    ("unit_price", MONEY),
    ("unit_price_discount", MONEY),
    ("line_total", MONEY),
    ("modified_date", TS),
)

CUSTOMER_ACCOUNT = _struct(
    ("customer_id", LongType()),
    ("person_id", LongType()),
    ("store_id", LongType()),
    ("territory_id", IntegerType()),
    ("account_number", StringType()),
    ("rowguid", StringType()),
    ("modified_date", TS),
)

PERSON = _struct(
    ("business_entity_id", LongType()),
    ("person_type", StringType()),
    ("name_style", BooleanType()),
    ("title", StringType()),
    ("first_name", StringType()),
    ("middle_name", StringType()),
    ("last_name", StringType()),
    ("email_promotion", IntegerType()),
    ("email_address", StringType()),
    ("phone_number", StringType()),
    ("address_line1", StringType()),
    ("city", StringType()),
    ("state_province_id", IntegerType()),
    ("postal_code", StringType()),
    ("rowguid", StringType()),
    ("modified_date", TS),
)

PRODUCT = _struct(
    ("product_id", LongType()),
    ("name", StringType()),
    ("product_number", StringType()),
    ("color", StringType()),
    ("size", StringType()),
    ("weight", DoubleType()),
    ("standard_cost", MONEY),
    ("list_price", MONEY),
    ("product_subcategory_id", IntegerType()),
    ("subcategory_name", StringType()),
    ("category_name", StringType()),
    ("sell_start_date", TS),
    ("sell_end_date", TS),
    ("modified_date", TS),
)

SALES_PERSON = _struct(
    ("business_entity_id", LongType()),
    ("territory_id", IntegerType()),
    ("territory_name", StringType()),
    ("job_title", StringType()),
    ("sales_quota", MONEY),
    ("bonus", MONEY),
    ("commission_pct", DoubleType()),
    ("sales_ytd", MONEY),
    ("sales_last_year", MONEY),
    ("modified_date", TS),
)

STATE_PROVINCE = _struct(
    ("state_province_id", IntegerType()),
    ("state_province_code", StringType()),
    ("country_region_code", StringType()),
    ("name", StringType()),
    ("territory_id", IntegerType()),
)

CUSTOMER_REQUEST = _struct(
    ("request_id", LongType()),
    ("requested_at", TS),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email_address", StringType()),
    ("phone", StringType()),
    ("address_line1", StringType()),
    ("city", StringType()),
    ("state_province", StringType()),
    ("postal_code", StringType()),
    ("country_region", StringType()),
)

PRICE_REQUEST = _struct(
    ("request_id", LongType()),
    ("requested_at", TS),
    ("requested_by", StringType()),
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("new_price", MONEY),
)

CUSTOMER_IMAGE = _struct(
    ("customer_id", LongType()),
    ("person_id", LongType()),
    ("store_id", LongType()),
    ("territory_id", IntegerType()),
    ("account_number", StringType()),
    ("modified_date", TS),
)

PRODUCT_IMAGE = _struct(
    ("product_id", LongType()),
    ("name", StringType()),
    ("list_price", MONEY),
    ("standard_cost", MONEY),
    ("product_subcategory_id", IntegerType()),
    ("modified_date", TS),
)

CHANGE_FEED = _struct(
    ("seq", LongType()),
    ("statement_id", LongType()),
    ("table_name", StringType()),
    ("actor", StringType()),
    ("changed_at", TS),
    ("set_columns", ArrayType(StringType(), True)),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("customer_before", CUSTOMER_IMAGE),
    ("customer_after", CUSTOMER_IMAGE),
    ("product_before", PRODUCT_IMAGE),
    ("product_after", PRODUCT_IMAGE),
)

STATEMENT_END = _struct(
    ("statement_id", LongType()),
    ("ended_at", TS),
    ("first_seq", LongType()),
    ("last_seq", LongType()),
)

REQUEST_LOG = _struct(
    ("request_id", LongType()),
    ("session_id", IntegerType()),
    ("login_name", StringType()),
    ("host_name", StringType()),
    ("is_user_process", BooleanType()),
    ("start_time", TS),
    ("status", StringType()),
    ("command", StringType()),
    ("database_name", StringType()),
    ("schema_name", StringType()),
    ("table_name", StringType()),
    ("access_kind", StringType()),
    ("permission_name", StringType()),
    ("cpu_us", LongType()),
    ("elapsed_us", LongType()),
    ("logical_reads", LongType()),
    ("writes", LongType()),
    ("statement_text", StringType()),
    ("start_offset", IntegerType()),
    ("end_offset", IntegerType()),
    ("query_plan", StringType()),
)

ROLE_ENTITLEMENT = _struct(
    ("role_name", StringType()),
    ("entry_kind", StringType()),
    ("member_name", StringType()),
    ("class_desc", StringType()),
    ("schema_name", StringType()),
    ("table_name", StringType()),
    ("permission_name", StringType()),
    ("state_desc", StringType()),
)

CUSTOMER_ARCHIVE = _struct(
    ("archive_id", LongType()),
    ("customer_id", LongType()),
    ("person_id", LongType()),
    ("store_id", LongType()),
    ("territory_id", IntegerType()),
    ("account_number", StringType()),
    ("archived_by", StringType()),
    ("archived_date", TS),
    ("archive_reason", StringType()),
)

AUDIT = _struct(
    ("seq", LongType()),
    ("audit_id", LongType()),
    ("table_name", StringType()),
    ("action_type", StringType()),
    ("record_id", StringType()),
    ("action_user", StringType()),
    ("action_date_time", TS),
    ("description", StringType()),
)

ALERT = _struct(
    ("table_name", StringType()),
    ("statement_id", LongType()),
    ("alert_type", StringType()),
    ("subject", StringType()),
    ("body", StringType()),
    ("raised_at", TS),
    ("row_count", LongType()),
)

ALERT_OUTBOX = StructType(ALERT.fields + [StructField("recipients", StringType(), True)])

MONTHLY_TOTALS = _struct(
    ("sales_year", IntegerType()),
    ("sales_month", IntegerType()),
    ("total_orders", LongType()),
    ("total_revenue", TOTAL),
)

DAY = DateType()

TABLES: dict[str, StructType] = {
    "order_header": ORDER_HEADER,
    "order_detail": ORDER_DETAIL,
    "customer_account": CUSTOMER_ACCOUNT,
    "person": PERSON,
    "product": PRODUCT,
    "sales_person": SALES_PERSON,
    "state_province": STATE_PROVINCE,
    "customer_request": CUSTOMER_REQUEST,
    "price_request": PRICE_REQUEST,
    "change_feed": CHANGE_FEED,
    "statement_end": STATEMENT_END,
    "request_log": REQUEST_LOG,
    "role_entitlement": ROLE_ENTITLEMENT,
}

# Key whose equal values mark repeated deliveries of one row.
DELIVERY_KEYS: dict[str, list[str]] = {
    "order_header": ["sales_order_id"],
    "order_detail": ["sales_order_detail_id"],
    "change_feed": ["seq"],
    "statement_end": ["statement_id"],
}
