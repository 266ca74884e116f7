"""Skew-safe helpers against brute force, and approximate or learned results against their accuracy bounds."""

from __future__ import annotations

import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators.analytics import category_sales_month, top_k_per_group
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.sequence import ordered_within_key, rank_descending, smaller_values
from ledgerlake.operators.scoring import with_scores
from ledgerlake.operators.upkeep import order_total_reconciliation
from ledgerlake.plans import analytics as jobs
from ledgerlake.sources.tables import read_clean, read_table


def _skewed(spark, n=3000):
    rng = random.Random(7)
    rows = []
    for seq in range(n):
        key = 0 if rng.random() < 0.5 else rng.randint(1, 40)  # key 0 holds about half of the rows
        rows.append((key, seq * 3 + rng.randint(0, 2), rng.randint(0, 50), None if seq % 97 == 0 else seq))
    return spark.createDataFrame(rows, "k long, o long, v long, payload long")


def test_neighbours_and_positions_match_a_plain_window(spark):
    df = _skewed(spark)
    got = ordered_within_key(
        df, ["k"], "o", prev_cols=["payload"], next_cols=["v"], position="pos", partitions=7
    )
    w = Window.partitionBy("k").orderBy("o")
    want = df.select(
        "k", "o", F.lag("payload").over(w).alias("prev_payload"), F.lead("v").over(w).alias("next_v"),
        F.row_number().over(w).cast("long").alias("pos"),
    )
    cols = ["k", "o", "prev_payload", "next_v", "pos"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_rank_matches_window_rank_with_ties(spark):
    df = _skewed(spark).select("k", "v", "o")
    want = df.select("k", "o", F.rank().over(Window.partitionBy("k").orderBy(F.desc("v"))).alias("r"))
    got = rank_descending(df, "v", "r", keys=["k"], partitions=5).select("k", "o", "r")
    assert sorted(got.collect()) == sorted(want.collect())
    unkeyed = rank_descending(df, "v", "r", partitions=5).select("o", "r")
    assert sorted(unkeyed.collect()) == sorted(df.select("o", F.rank().over(Window.orderBy(F.desc("v")))).collect())


def test_running_counts_match_a_plain_window(spark):
    df = _skewed(spark).withColumn("flag", (F.col("v") % 3 == 0) | F.col("payload").isNull())
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("k", "o", F.sum(F.col("flag").cast("long")).over(w).alias("n"))
    got = ordered_within_key(df, ["k"], "o", partitions=6, running_count=("flag", "n"))
    assert sorted(got.select("k", "o", "n").collect()) == sorted(want.collect())


def test_rank_keeps_null_values_and_keys(spark):
    df = spark.createDataFrame([(1, 5, 1), (1, None, 2), (1, None, 3), (None, 7, 4), (None, 9, 5), (1, 8, 6)], "k long, v long, o long")
    want = df.select("o", F.rank().over(Window.partitionBy("k").orderBy(F.desc("v"))).alias("r"))
    assert sorted(rank_descending(df, "v", "r", keys=["k"], partitions=3).select("o", "r").collect()) == sorted(want.collect())


def test_long_chain_is_one_component(spark):
    # Ids rise from both ends of the chain towards its middle.
    chain = [*range(0, 1000, 2), *range(999, 0, -2)]
    links = spark.createDataFrame(list(zip(chain[:-1], chain[1:], strict=True)) + [(5000, 5000), (None, 7)], "a long, b long")
    got = connected_components(links, "a", "b").collect()
    assert sorted(r.node for r in got) == list(range(1, 1000)) and {r.component for r in got} == {0}


def test_salted_top_k_matches_plain_window(spark):
    df = _skewed(spark)
    order = [F.desc("v"), F.asc("o")]
    got = top_k_per_group(df, ["k"], order, 3, "rk", salt_from="o", salt_buckets=8).select("k", "o", "rk")
    w = Window.partitionBy("k").orderBy(*order)
    want = df.withColumn("rk", F.row_number().over(w)).filter("rk <= 3").select("k", "o", "rk")
    assert sorted(got.collect()) == sorted(want.collect())


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_contact = {}
    for pid, email, phone in rows:
        find(pid)
        if email is not None:
            by_contact.setdefault(("e", email.rstrip(" ").lower()), []).append(pid)
        if phone is not None:
            by_contact.setdefault(("p", phone), []).append(pid)
    for members in by_contact.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), []).append(pid)
    out = set()
    for members in groups.values():
        if len(members) > 1:
            out.update((m, min(members), len(members)) for m in members)
    return out


def test_identity_groups_equal_union_find(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        people = read_table(spark, folder, "person").select("business_entity_id", "email_address", "phone_number")
        want = _union_find_groups([tuple(r) for r in people.collect()])
        got = {tuple(r) for r in jobs.customer_identity_groups(spark, folder).collect()}
        assert got == want


def test_identity_groups_follow_chains(spark):
    from ledgerlake.operators.identity import identity_groups
    from ledgerlake.sources.schemas import PERSON
    from tests.rows import frame

    # Made-up people: 1-2 share a mailbox (differing in case and trailing spaces), 2-3 a phone, 4 stands alone.
    people = frame(
        spark,
        PERSON,
        [
            {"business_entity_id": 1, "email_address": "a@example.com", "phone_number": "555-1"},
            {"business_entity_id": 2, "email_address": "A@Example.com  ", "phone_number": "555-2"},
            {"business_entity_id": 3, "email_address": None, "phone_number": "555-2"},
            {"business_entity_id": 4, "email_address": " a@example.com", "phone_number": None},
        ],
    )
    assert {tuple(r) for r in identity_groups(people).collect()} == {(1, 1, 3), (2, 1, 3), (3, 1, 3)}


def test_identity_groups_settle_on_a_long_chain(spark):
    from ledgerlake.operators.identity import identity_groups
    from ledgerlake.sources.schemas import PERSON
    from tests.rows import frame

    # Made-up people in one chain: pairs (0,1), (2,3), ... share a phone; pairs (1,2), (3,4), ... a mailbox.
    n = 64
    rows = []
    for i in range(n):
        phone = f"555-{i // 2}"
        email = f"m{(i + 1) // 2}@example.com"
        rows.append({"business_entity_id": 1000 - i, "email_address": email, "phone_number": phone})
    got = {tuple(r) for r in identity_groups(frame(spark, PERSON, rows)).collect()}
    want = {tuple(x) for x in _union_find_groups([(r["business_entity_id"], r["email_address"], r["phone_number"]) for r in rows])}
    assert got == want and len({g for _, g, _ in got}) == 1


def test_approximate_results_stay_within_bounds(spark, sf001):
    orders = read_table(spark, sf001, "order_header").dropDuplicates(["sales_order_id"])
    exact = {
        (r.y, r.m): r.n
        for r in orders.groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    approx = {(r.sales_year, r.sales_month): r.approx_customers
              for r in jobs.approx_unique_customers_monthly(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    values = {}
    for r in orders.select(F.year("order_date").alias("y"), "total_due").collect():
        values.setdefault(r.y, []).append(r.total_due)
    for row in jobs.order_value_quantiles(spark, sf001).collect():
        ordered = sorted(values[row.sales_year])
        n = len(ordered)
        assert row.order_count == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)

    lines = read_table(spark, sf001, "order_detail").dropDuplicates(["sales_order_detail_id"])
    n = lines.count()
    counts = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    heavy = {r.product_id: r.approx_lines for r in jobs.heavy_hitter_products(spark, sf001).collect()}
    assert all(pid in heavy for pid, c in counts.items() if c >= 0.01 * n)
    assert all(counts[pid] >= 0.005 * n and abs(heavy[pid] - counts[pid]) <= 0.005 * n for pid in heavy)


def test_churn_scores_rank_churners_higher(spark, sf001):
    orders = read_table(spark, sf001, "order_header").dropDuplicates(["sales_order_id"])
    before = {r.customer_id for r in orders.filter("order_date < '2025-01-01'").select("customer_id").distinct().collect()}
    active = {
        r.customer_id
        for r in orders.filter("order_date >= '2025-01-01' AND order_date < '2025-07-01'").select("customer_id").collect()
    }
    scores = {r.customer_id: r.churn_score for r in jobs.customer_churn_scores(spark, sf001).collect()}
    assert set(scores) == before and all(0.0 <= s <= 1.0 for s in scores.values())
    pos = [scores[c] for c in before if c not in active]
    neg = [scores[c] for c in before if c in active]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.65


def test_revenue_forecast_error(spark, data_root):
    import os

    folder = os.path.join(data_root, "sf0.1")
    orders = read_table(spark, folder, "order_header").dropDuplicates(["sales_order_id"])
    actual = {
        (r.territory_id, r.m): (r.rev, r.n)
        for r in orders.filter("order_date >= '2025-01-01' AND order_date < '2025-07-01'")
        .groupBy("territory_id", F.month("order_date").alias("m"))
        .agg(F.sum("total_due").cast("double").alias("rev"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    forecast = {(r.territory_id, r.sales_month): r.forecast_revenue
                for r in jobs.monthly_revenue_forecast(spark, folder).collect()}
    assert set(forecast) >= set(actual)
    error = sum(abs(forecast.get(k, 0.0) - a) for k, (a, _) in actual.items())
    assert error / sum(a for a, _ in actual.values()) <= 0.25


def test_smaller_values_of_hot_and_null_keys(spark):
    rows = [("a", i % 50) for i in range(2000)] + [("a", None)] * 3 + [(None, 7), (None, 8), ("b", None)]
    got = {(r.k, r.v): r.smaller for r in smaller_values(spark.createDataFrame(rows, "k string, v int"), "k", "v").collect()}
    largest = 10**9
    want = {(k, v): sum(k2 == k and (largest if v2 is None else v2) < (largest if v is None else v) for k2, v2 in rows) for k, v in set(rows)}
    assert got == want


def test_scores_by_share_of_smaller_values(spark):
    values = [1, 1, 1, 1, 2, 3, 4, 5, 6, None]
    df = with_scores(spark.createDataFrame([(v, 0) for v in values], "v int, same int"), {"s": F.col("v"), "t": F.col("same")})
    assert sorted(((r.v, r.s, r.t) for r in df.collect()), key=str) == sorted(
        ((v, 1 + 5 * sum(u is not None and (v is None or u < v) for u in values) // 10, 1) for v in values), key=str
    )
    assert with_scores(df.select("v").limit(0), {"s": F.col("v")}).count() == 0


def _lines_keep_their_tasks(report):
    """Whether lines are dealt by order in a way that adaptive planning leaves alone."""
    plan = report._jdf.queryExecution().executedPlan().toString()
    return re.search(r"hashpartitioning\(sales_order_id#\d+L, 8\), REPARTITION_BY_NUM", plan) is not None


def test_lines_by_category_are_not_merged_into_few_tasks(spark, sf0001):
    headers, lines, products = read_clean(spark, sf0001, "order_header"), read_table(spark, sf0001, "order_detail"), read_table(spark, sf0001, "product")
    assert _lines_keep_their_tasks(category_sales_month(headers, lines, products))


def test_reconciled_lines_are_not_merged_into_few_tasks(spark, sf0001):
    headers, lines = read_clean(spark, sf0001, "order_header"), read_table(spark, sf0001, "order_detail")
    assert _lines_keep_their_tasks(order_total_reconciliation(headers, lines))
