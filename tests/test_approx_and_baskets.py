"""Frequent item sets and rules against brute force; approximate summaries within their stated error."""

import datetime as dt
import itertools
import os
import random
from decimal import Decimal

import pyspark.sql.functions as F

from cafeflow.operators import approx, baskets
from cafeflow.sources.tables import Tables
from tests.conftest import make_df


def _basket_data(spark):
    rng = random.Random(11)
    items = [f"It{i:03d}" for i in range(1, 9)]
    menu = make_df(spark, "menu_items", [(i, f"S{i}", f"N{i}", "C", "S", Decimal("1.00")) for i in items])
    rows, rid, sets = [], 0, []
    for o in range(300):
        k = rng.randint(1, 4)
        chosen = rng.sample(items[:4], min(k, 4)) if rng.random() < 0.6 else rng.sample(items, k)
        lines = chosen + ([chosen[0]] if rng.random() < 0.2 else []) + (["ItZZZ"] if rng.random() < 0.1 else [])
        for it in lines:
            rid += 1
            rows.append((rid, f"O{o}", dt.datetime(2024, 1, 1, 8), it, 1, "A", "in"))
        sets.append(frozenset(chosen))
    return make_df(spark, "order_lines", rows), menu, sets


def test_frequent_itemsets_and_rules_match_brute_force(spark):
    lines, menu, sets = _basket_data(spark)
    min_support, min_conf = 0.05, 0.3
    b = len(sets)
    support = {}
    universe = sorted(set().union(*sets))
    for k in range(1, 5):
        for combo in itertools.combinations(universe, k):
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= min_support * b:
                support[combo] = n
    got = {tuple(r.items): (r.orders, round(r.support, 9)) for r in baskets.frequent_itemsets(lines, menu, min_support).collect()}
    assert got == {k: (v, round(v / b, 9)) for k, v in support.items()}
    rules = {}
    for s, n in support.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = n / support[x]
            if conf >= min_conf:
                rules[(x, y)] = (round(n / b, 9), round(conf, 9), round(conf / (support[(y,)] / b), 9))
    got_rules = {(tuple(r.antecedent), r.consequent): (round(r.support, 9), round(r.confidence, 9), round(r.lift, 9))
                 for r in baskets.association_rules(lines, menu, min_support, min_conf).collect()}
    assert got_rules == rules


def test_approximate_summaries_within_their_bounds(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    est = {(r.year, r.month): r.customers for r in approx.approx_distinct_customers_by_month(t.order_lines).collect()}
    exact = {(r.y, r.m): r.n for r in t.order_lines.filter("cust_name is not null and created_at is not null")
             .groupBy(F.year("created_at").alias("y"), F.month("created_at").alias("m"))
             .agg(F.count_distinct("cust_name").alias("n")).collect()}
    assert est.keys() == exact.keys() and all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    n = t.order_lines.count()
    counts = {r.item_id: r["count"] for r in t.order_lines.groupBy("item_id").count().collect()}
    heavy = {r.item_id: r.lines for r in approx.approx_heavy_items(t.order_lines, share=0.01).collect()}
    assert {i for i, c in counts.items() if c > 0.01 * n} <= set(heavy)
    assert all(counts[i] >= 0.005 * n and abs(heavy[i] - counts[i]) <= 0.001 * n for i in heavy)

    values = sorted(float(r.v) for r in t.order_lines.dropDuplicates(["row_id"]).join(t.menu_items, "item_id")
                    .groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("item_price")).alias("v"))
                    .filter("v is not null").collect())
    for r in approx.approx_order_value_quantiles(t.order_lines, t.menu_items).collect():
        at_most = sum(1 for v in values if v <= r.order_value) / len(values)
        below = sum(1 for v in values if v < r.order_value) / len(values)
        assert below - 0.01 <= r.probability <= at_most + 0.01


def test_item_sets_of_any_size_are_found_and_no_baskets_give_none(spark):
    items = [f"It{i:03d}" for i in range(1, 7)]
    menu = make_df(spark, "menu_items", [(i, f"S{i}", f"N{i}", "C", "S", Decimal("1.00")) for i in items])
    lines = make_df(spark, "order_lines", [(n, f"O{n % 2}", dt.datetime(2024, 1, 1, 8), items[n // 2], 1, "A", "in") for n in range(12)])
    found = baskets.frequent_itemsets(lines, menu, 1.0).collect()
    assert sorted(tuple(r.items) for r in found) == sorted(c for k in range(1, 7) for c in itertools.combinations(items, k))
    assert {(r.orders, r.support) for r in found} == {(2, 1.0)}
    assert baskets.frequent_itemsets(lines.limit(0), menu).isEmpty() and baskets.association_rules(lines.limit(0), menu).isEmpty()
