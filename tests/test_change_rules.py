"""Validation, alert, restore and text rules on small hand-built tables (all rows are made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions import utf16_slice
from ledgerlake.operators import changes, customers, governance, merge, pricing
from ledgerlake.sources.schemas import (
    CHANGE_FEED,
    CUSTOMER_ACCOUNT,
    CUSTOMER_REQUEST,
    PERSON,
    PRICE_REQUEST,
    PRODUCT,
    REQUEST_LOG,
    ROLE_ENTITLEMENT,
    STATE_PROVINCE,
)
from tests.rows import frame, money, ts

STATES = [
    {"state_province_id": 79, "state_province_code": "WA", "country_region_code": "US", "name": "Washington",
     "territory_id": 1},
    {"state_province_id": 80, "state_province_code": "WA", "country_region_code": "AU",
     "name": "Western Australia", "territory_id": 9},
]


def _request(rid, **fields):
    base = {"request_id": rid, "requested_at": ts("2025-01-01"), "first_name": "Ana", "last_name": "Ray",
            "email_address": f"ana{rid}@example.com", "address_line1": "1 Main St", "state_province": "Washington"}
    base.update(fields)
    return base


def test_customer_requests_first_failure_and_email_order(spark):
    requests = frame(
        spark,
        CUSTOMER_REQUEST,
        [
            _request(1, email_address="@."),
            _request(2, email_address="a.b@c"),
            _request(3, email_address="HELD@Example.com  "),
            _request(4, email_address="same@example.com", address_line1="   "),
            _request(5, email_address="same@example.com"),
            _request(6, email_address="Same@example.com "),
            _request(7, first_name="  ", last_name=None),
            _request(8, last_name="\t"),
            _request(9, state_province="washington  ", country_region="us"),
            _request(10, state_province="Washington", country_region="AU"),
            _request(11, email_address="x" * 60 + "@example.com"),
        ],
    )
    people = frame(spark, PERSON, [{"business_entity_id": 1, "email_address": "held@example.com"}])
    states = frame(spark, STATE_PROVINCE, STATES)
    out = customers.validate_customers(customers.cut_requests(requests), people, states)
    got = {r.request_id: (r.status, r.reason) for r in out.collect()}
    assert got[1] == ("accepted", None)
    assert got[2] == ("rejected", "invalid_email")
    assert got[3] == ("rejected", "email_in_use")
    assert got[4] == ("rejected", "blank_address")
    assert got[5] == ("accepted", None)
    assert got[6] == ("rejected", "email_in_use")
    assert got[7] == ("rejected", "blank_first_name")
    assert got[8] == ("accepted", None)  # a tab is not blank
    assert got[9] == ("accepted", None)
    assert got[10] == ("rejected", "unknown_state")
    assert got[11] == ("rejected", "invalid_email")  # cut to 50 characters, the '@' is gone
    assert out.count() == requests.count()


def test_price_requests_compare_with_the_price_left_by_earlier_requests(spark):
    products = frame(
        spark,
        PRODUCT,
        [{"product_id": 1, "name": "Chain ", "list_price": money(10)},
         {"product_id": 2, "name": "chain", "list_price": money(5)}],
    )
    requests = frame(
        spark,
        PRICE_REQUEST,
        [
            {"request_id": 1, "product_id": 1, "new_price": money(12)},
            {"request_id": 2, "product_name": "CHAIN", "new_price": money(12)},
            {"request_id": 3, "product_id": 1, "new_price": money(0)},
            {"request_id": 4, "product_id": 1, "new_price": None},
            {"request_id": 5, "product_name": "  ", "new_price": money(3)},
            {"request_id": 6, "product_id": 99, "new_price": money(3)},
            {"request_id": 7, "product_id": 1, "new_price": money(-1)},
        ],
    )
    out = {r.request_id: r for r in pricing.validate_prices(requests, products).collect()}
    assert (out[1].status, out[1].old_price) == ("accepted", money(10))
    assert (out[2].reason, out[2].product_id, out[2].old_price) == ("price_unchanged", 1, money(12))
    assert (out[3].status, out[3].old_price) == ("accepted", money(12))
    assert out[4].reason == "invalid_price" and out[4].old_price is None
    assert out[5].reason == "no_product" and out[5].product_id is None
    assert out[6].reason == "product_not_found" and out[6].product_id is None
    assert out[7].reason == "invalid_price"
    changed = pricing.accepted_changes(pricing.validate_prices(requests, products), products)
    table = {r.product_id: r.list_price for r in pricing.apply_prices(products, changed).collect()}
    assert table == {1: money(0), 2: money(5)}


def _change(seq, statement, table, before=None, after=None, set_columns=(), at="2025-01-01 10:00", actor="ann"):
    row = {"seq": seq, "statement_id": statement, "table_name": table, "actor": actor, "changed_at": ts(at),
           "set_columns": list(set_columns)}
    if table == changes.CUSTOMER_TABLE:
        row.update(customer_id=(after or before or {}).get("customer_id"), customer_before=before, customer_after=after)
    else:
        row.update(product_id=(after or before or {}).get("product_id"), product_before=before, product_after=after)
    return row


def _product(pid, price):
    return {"product_id": pid, "name": f"P{pid}", "list_price": money(price), "standard_cost": money(1),
            "product_subcategory_id": None, "modified_date": ts("2024-01-01")}


def _customer(cid, person):
    return {"customer_id": cid, "person_id": person, "store_id": None, "territory_id": 1, "account_number": "AC1",
            "modified_date": ts("2024-01-01")}


def test_price_alerts_truncate_the_ratio(spark):
    rows = [
        _change(1, 10, changes.PRODUCT_TABLE, _product(1, 100), _product(1, 110), ["list_price"]),
        _change(2, 11, changes.PRODUCT_TABLE, _product(1, 100), _product(1, "110.005"), ["list_price"]),
        _change(3, 12, changes.PRODUCT_TABLE, _product(1, 100), _product(1, "110.01"), ["list_price"]),
        _change(4, 13, changes.PRODUCT_TABLE, _product(1, 100), _product(1, 89), ["list_price"]),
        _change(5, 14, changes.PRODUCT_TABLE, _product(1, 0), _product(1, 50), ["list_price"]),
        _change(6, 15, changes.PRODUCT_TABLE, _product(1, 100), _product(1, 200), ["name"]),
    ]
    feed = frame(spark, CHANGE_FEED, rows)
    assert sorted(r.statement_id for r in changes.price_change_alerts(feed).collect()) == [12, 13]


def test_one_alert_per_deleting_statement_and_sensitive_assignments(spark):
    rows = [
        _change(1, 20, changes.CUSTOMER_TABLE, _customer(1, 5), None, at="2025-01-02"),
        _change(2, 20, changes.CUSTOMER_TABLE, _customer(2, 6), None, at="2025-01-01"),
        _change(3, 20, changes.CUSTOMER_TABLE, _customer(3, 7), None, at="2025-01-03"),
        _change(4, 21, changes.CUSTOMER_TABLE, _customer(4, 8), _customer(4, 8), ["person_id"]),
        _change(5, 22, changes.CUSTOMER_TABLE, _customer(5, 8), _customer(5, 8), ["account_number"]),
    ]
    feed = frame(spark, CHANGE_FEED, rows)
    deletes = changes.delete_alerts(feed).collect()
    assert len(deletes) == 1 and deletes[0].row_count == 3 and deletes[0].raised_at == ts("2025-01-01")
    assert deletes[0].subject == "CRITICAL: Customer Record Deleted"
    assert [r.statement_id for r in changes.sensitive_update_alerts(feed).collect()] == [21]
    audit = {r.seq: r.description for r in changes.all_audit_rows(feed).collect()}
    assert audit[1] == "The record that was deleted by ann belong to customer with CustomerId: 1"
    assert audit[4] == "Customer info updated for CustomerID: 4"


def test_restore_takes_the_last_change_per_key(spark):
    accounts = frame(spark, CUSTOMER_ACCOUNT, [dict(_customer(1, 10), rowguid="g1"), dict(_customer(2, 20), rowguid="g2")])
    rows = [
        _change(1, 1, changes.CUSTOMER_TABLE, _customer(1, 10), _customer(1, 11)),
        _change(2, 2, changes.CUSTOMER_TABLE, _customer(1, 11), None),
        _change(3, 3, changes.CUSTOMER_TABLE, None, _customer(1, 12)),
        _change(4, 4, changes.CUSTOMER_TABLE, _customer(2, 20), None),
        _change(5, 5, changes.CUSTOMER_TABLE, None, _customer(3, 30)),
    ]
    feed = frame(spark, CHANGE_FEED, rows)
    out = {r.customer_id: r for r in merge.apply_changes(accounts, feed, "customer").collect()}
    assert sorted(out) == [1, 3]
    assert out[1].person_id == 12 and out[1].rowguid == "g1" and out[3].rowguid is None
    versions = merge.customer_versions(accounts, feed).filter(F.col("customer_id") == 1).orderBy("version").collect()
    assert [(v.version, v.person_id, v.is_current) for v in versions] == [(1, 10, False), (2, 11, False), (3, 12, True)]
    assert versions[1].valid_to == ts("2025-01-01 10:00")


def test_statement_text_slices_utf16_units(spark):
    df = spark.createDataFrame(
        [("SELECT 1; SELECT 2", 20, -1), ("ab😀cd", 0, 4), ("ab😀cd", 6, -1), ("héllo", 2, 4), (None, 0, -1)],
        "t string, s int, e int",
    )
    got = [r[0] for r in df.select(utf16_slice(F.col("t"), F.col("s"), F.col("e"))).collect()]
    assert got == ["SELECT 2", "ab�", "�cd", "él", None]


def test_access_review_grants_denies_and_scopes(spark):
    ent = frame(
        spark,
        ROLE_ENTITLEMENT,
        [
            {"role_name": "hr_role", "entry_kind": "MEMBER", "member_name": "Hr_User"},
            {"role_name": "hr_role", "entry_kind": "PERMISSION", "class_desc": "OBJECT_OR_COLUMN",
             "schema_name": "Person", "table_name": "Person", "permission_name": "SELECT", "state_desc": "GRANT"},
            {"role_name": "sales_role", "entry_kind": "MEMBER", "member_name": "sales_user"},
            {"role_name": "sales_role", "entry_kind": "PERMISSION", "class_desc": "SCHEMA", "schema_name": "Sales",
             "permission_name": "CONTROL", "state_desc": "GRANT"},
            {"role_name": "sales_role", "entry_kind": "PERMISSION", "class_desc": "OBJECT_OR_COLUMN",
             "schema_name": "Sales", "table_name": "Secret", "permission_name": "SELECT", "state_desc": "DENY"},
        ],
    )
    log = frame(
        spark,
        REQUEST_LOG,
        [
            {"request_id": 1, "login_name": "hr_user", "schema_name": "person", "table_name": "PERSON",
             "permission_name": "SELECT"},
            {"request_id": 2, "login_name": "hr_user", "schema_name": "Person", "table_name": "Address",
             "permission_name": "SELECT"},
            {"request_id": 3, "login_name": "sales_user", "schema_name": "Sales", "table_name": "Order",
             "permission_name": "UPDATE"},
            {"request_id": 4, "login_name": "sales_user", "schema_name": "Sales", "table_name": "Secret",
             "permission_name": "SELECT"},
            {"request_id": 5, "login_name": "nobody", "schema_name": "Sales", "table_name": "Order",
             "permission_name": "SELECT"},
            {"request_id": 6, "login_name": "hr_user", "schema_name": None, "table_name": None,
             "permission_name": None},
        ],
    )
    got = {r.request_id: r.covered for r in governance.access_review(log, ent).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: False}
    summary = {r.login_name: r for r in governance.access_summary(governance.access_review(log, ent)).collect()}
    assert summary["sales_user"].uncovered_requests == 1 and summary["sales_user"].uncovered_objects == 1


def test_money_values_keep_scale(spark):
    assert money("110.005") == Decimal("110.0050")


def test_changes_without_a_key_belong_to_the_customer_in_their_images(spark, tmp_path):
    from ledgerlake.plans import backups
    from ledgerlake.streaming import jobs as streams

    accounts = frame(spark, CUSTOMER_ACCOUNT, [dict(_customer(n, 10 * n), rowguid=f"g{n}") for n in (1, 2, 3)])
    rows = [
        _change(1, 1, changes.CUSTOMER_TABLE, _customer(1, 10), _customer(1, 11)),
        _change(2, 2, changes.CUSTOMER_TABLE, _customer(2, 20), None),
        _change(3, 3, changes.CUSTOMER_TABLE, None, _customer(4, 40)),
        _change(4, 4, changes.CUSTOMER_TABLE, dict(_customer(3, 30), customer_id=None), None),
    ]
    feed = frame(spark, CHANGE_FEED, [dict(row, customer_id=None) for row in rows])
    accounts.write.parquet(f"{tmp_path}/customer_account.parquet")
    feed.write.parquet(f"{tmp_path}/change_feed.parquet")

    want = {1: 11, 3: 30, 4: 40}
    for job in (backups.apply_customer_changes, streams.customer_mirror_stream):
        assert {r.customer_id: r.person_id for r in job(spark, str(tmp_path)).collect()} == want
    found = {r.customer_id: r.change_type for r in backups.differential_snapshot(spark, str(tmp_path)).collect()}
    assert found == {1: "updated", 2: "deleted", 4: "inserted"}
    audit = {r.seq: (r.record_id, r.description) for r in changes.all_audit_rows(feed).collect()}
    assert audit[2] == ("2", "The record that was deleted by ann belong to customer with CustomerId: 2")
    assert audit[3] == ("4", "New customer added with CustomerID: 4") and audit[4] == (None, None)


def test_undoing_one_actor_keeps_what_others_assigned(spark):
    from ledgerlake.operators.undo import replay_products

    products = frame(spark, PRODUCT, [dict(_product(1, 10), color="red"), _product(2, 20), _product(3, 30)])
    rows = [
        _change(1, 1, changes.PRODUCT_TABLE, _product(1, 10), _product(1, 11), ["list_price"]),
        # The mistake: its price goes, while the name set by another statement stays.
        dict(_change(2, 2, changes.PRODUCT_TABLE, _product(1, 11), _product(1, 99), ["list_price"]), actor="bob"),
        _change(3, 3, changes.PRODUCT_TABLE, _product(1, 99), dict(_product(1, 99), name="New"), ["name"]),
        dict(_change(4, 4, changes.PRODUCT_TABLE, _product(2, 20), None), actor="bob"),
        _change(5, 5, changes.PRODUCT_TABLE, _product(3, 30), None),
        _change(6, 6, changes.PRODUCT_TABLE, _product(3, 30), _product(3, 31), ["list_price"]),
        dict(_change(7, 7, changes.PRODUCT_TABLE, None, _product(4, 40)), actor="bob"),
        _change(8, 8, changes.PRODUCT_TABLE, _product(4, 40), _product(4, 41), ["list_price"]),
        _change(9, 9, changes.PRODUCT_TABLE, None, _product(5, 50)),
    ]
    feed = frame(spark, CHANGE_FEED, rows)
    got = {r.product_id: (r.name, int(r.list_price), r.color) for r in replay_products(products, feed, F.col("actor") == "bob").collect()}
    assert got == {1: ("New", 11, "red"), 2: ("P2", 20, None), 5: ("P5", 50, None)}
