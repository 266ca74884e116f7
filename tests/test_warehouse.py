"""Versions of dimension rows, masked copies, recommendations and product pairs, on small made-up tables and against plain counting."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from ledgerlake.operators import analytics
from ledgerlake.operators.changes import CUSTOMER_TABLE
from ledgerlake.operators.identity import identity_groups
from ledgerlake.operators.recommendations import recommend_products
from ledgerlake.operators.warehouse import as_they_stood, dimension_versions
from ledgerlake.plans.analytics import product_recommendations
from ledgerlake.plans.warehouse import build_sales_warehouse, masked_test_copy
from ledgerlake.sources.schemas import CHANGE_FEED, CUSTOMER_ACCOUNT, ORDER_DETAIL, ORDER_HEADER
from ledgerlake.sources.tables import read_table
from tests.rows import frame, ts


def test_a_fact_gets_the_version_of_its_time(spark):
    def change(seq, day, territory, key=1):
        image = None if territory is None else {"customer_id": 1, "territory_id": territory}
        row = {"seq": seq, "table_name": CUSTOMER_TABLE, "customer_id": key, "changed_at": ts(f"2024-{day} 00:00")}
        return row | {"customer_before": {"customer_id": 1}, "customer_after": image}

    feed = frame(spark, CHANGE_FEED, [
        change(1, "02-10", 2),
        change(2, "06-01", 3, key=None),  # the key stands in the images only
        change(3, "04-01", 4),  # recorded after, but in force before, the change above: that one never holds
        change(4, "08-01", None),
        change(5, "10-01", 5),
    ])
    accounts = frame(spark, CUSTOMER_ACCOUNT, [{"customer_id": 1, "territory_id": 1}, {"customer_id": 2, "territory_id": 9}])
    versions = dimension_versions(accounts, feed, "customer_id", ["territory_id"])
    assert versions.count() == 6
    days = ["01-01", "02-09", "02-10", "03-31", "04-01", "07-31", "08-01", "09-30", "10-01", "12-31"]
    facts = [(i, 1, ts(f"2024-{d} 00:00")) for i, d in enumerate(days)] + [(10, 2, ts("2024-05-05")), (11, 3, ts("2024-05-05"))]
    facts = spark.createDataFrame(facts, "n int, customer_id long, at timestamp_ntz")
    got = as_they_stood(facts, versions, "customer_id", "at", {"territory": "territory_id"}).orderBy("n").collect()
    assert [r.territory for r in got] == [1, 1, 2, 2, 4, 4, None, None, 5, 5, 9, None]


def test_lines_without_an_order_are_quarantined(spark, odd_dir, tmp_path):
    facts = build_sales_warehouse(spark, odd_dir, out_dir=str(tmp_path))
    (run,) = tmp_path.iterdir()
    lines = read_table(spark, odd_dir, "order_detail").select("sales_order_detail_id").distinct().count()
    quarantined = spark.read.parquet(f"{run}/order_lines").filter("orphan = 'true'")
    orders = read_table(spark, odd_dir, "order_header")
    assert facts.count() + quarantined.count() == lines
    assert quarantined.join(orders, "sales_order_id").count() == 0


def test_a_masked_copy_hides_values_and_keeps_links(spark, odd_dir, sf0001, tmp_path):
    for folder in (odd_dir, sf0001):
        people = read_table(spark, folder, "person")
        masked = masked_test_copy(spark, folder, out_dir=str(tmp_path))
        stored = {r.business_entity_id: r for r in people.collect()}
        rows = masked.collect()
        assert len(rows) == people.count()
        for column in ["first_name", "middle_name", "last_name", "email_address", "phone_number", "address_line1"]:
            known = {r[column].strip().lower() for r in stored.values() if r[column] is not None}
            for row in rows:
                assert (row[column] is None) == (stored[row.business_entity_id][column] is None)
                assert row[column] is None or (row[column].strip() and row[column].strip().lower() not in known)
        assert sorted(identity_groups(masked).collect()) == sorted(identity_groups(people).collect())
        assert sorted(masked_test_copy(spark, folder, out_dir=str(tmp_path)).collect(), key=repr) == sorted(rows, key=repr)
        other = masked_test_copy(spark, folder, secret="another", out_dir=str(tmp_path))
        emails = {r.email_address for r in rows if r.email_address}
        assert other.filter(F.col("email_address").isin(*emails)).count() == 0


def test_recommendations_are_new_to_the_customer(spark):
    bought = {1: [1, 2, 3], 2: [1, 2], 3: [1], 4: [4]}  # customer 4 lives elsewhere
    headers = [{"sales_order_id": c, "customer_id": c, "territory_id": 2 if c == 4 else 1, "order_date": ts("2024-01-01 00:00")} for c in bought]
    headers.append({"sales_order_id": 9, "customer_id": 3, "territory_id": 1, "order_date": ts("2025-01-01 00:00")})
    lines = [{"sales_order_id": c, "sales_order_detail_id": 10 * c + p, "product_id": p} for c, ps in bought.items() for p in ps]
    lines += [lines[0], {"sales_order_id": 9, "sales_order_detail_id": 99, "product_id": 7}]
    got = recommend_products(frame(spark, ORDER_HEADER, headers), frame(spark, ORDER_DETAIL, lines), ts("2025-01-01 00:00"), k=2)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 4), (2, 1, 3), (2, 2, 4), (3, 1, 2), (3, 2, 3), (4, 1, 1), (4, 2, 2)]


def test_recommendations_hit_as_often_as_best_sellers(spark, data_root):
    folder = f"{data_root}/sf0.1"
    sold = read_table(spark, folder, "order_header").join(read_table(spark, folder, "order_detail"), "sales_order_id")
    past, future = defaultdict(set), defaultdict(set)
    for customer, product, early in sold.select("customer_id", "product_id", F.expr("order_date < '2025-01-01'")).distinct().collect():
        (past if early else future)[customer].add(product)
    buyers = Counter(p for products in past.values() for p in products)
    ranking = sorted(buyers, key=lambda p: (-buyers[p], p))
    offers = defaultdict(list)
    for customer, rank, product in sorted(product_recommendations(spark, folder).collect()):
        offers[customer].append(product)
        assert rank == len(offers[customer])
    assert offers.keys() == {c for c in past if len(past[c]) < len(buyers)}
    assert all(len(set(o) - past[c]) == min(10, len(buyers) - len(past[c])) for c, o in offers.items())
    judged = past.keys() & future.keys()
    popular = sum(bool(future[c] & set([p for p in ranking if p not in past[c]][:10])) for c in judged)
    assert sum(bool(future[c] & set(offers[c])) for c in judged) >= 0.95 * popular


def test_pairs_of_a_large_order_are_formed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(analytics, "PAIRED_PRODUCTS", 4)
    baskets = {1: range(30), 2: range(20, 40), 3: [1, 2], 4: [5]}
    headers = frame(spark, ORDER_HEADER, [{"sales_order_id": o, "order_date": ts("2024-01-01 00:00")} for o in baskets])
    lines = [{"sales_order_id": o, "sales_order_detail_id": 100 * o + p, "product_id": p} for o, ps in baskets.items() for p in ps]
    got = analytics.product_pairs(headers, frame(spark, ORDER_DETAIL, lines), ts("2024-01-01 00:00"), ts("2025-01-01 00:00"), min_orders=2)
    together = Counter(pair for ps in baskets.values() for pair in combinations(ps, 2))
    assert {(r.product_a, r.product_b): r.orders_together for r in got.collect()} == {p: n for p, n in together.items() if n > 1}
