"""Distributed ranking and running maxima against a brute-force computation."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cafeflow.functions import ranking
from cafeflow.functions.ranking import global_rank, prefix_max_before


def brute_rank(values, dense, nulls_first):
    def sort_key(v):
        return (0 if nulls_first else 2, 0) if v is None else (1, -v)
    distinct = sorted(set(values), key=sort_key)
    out = []
    for v in values:
        if dense:
            out.append(distinct.index(v) + 1)
        else:
            out.append(1 + sum(1 for w in values if sort_key(w) < sort_key(v)))
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=40), st.booleans(), st.booleans())
def test_global_rank_matches_brute_force(spark, values, dense, nulls_first):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.rk for r in global_rank(df, "v", "rk", dense=dense, nulls_first=nulls_first, buckets=4).collect()}
    assert [got[i] for i in range(len(values))] == brute_rank(values, dense, nulls_first)


def test_prefix_max_before_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(k, None if rng.random() < 0.1 else rng.randint(0, 1000)) for k in rng.sample(range(10000), 300)]
    rows += [(rows[0][0], 5)]  # a repeated key is not before itself
    df = spark.createDataFrame(rows, "k long, v int")
    got = {(r.k, r.v): r.hw for r in prefix_max_before(df, "k", "v", "hw", buckets=8).collect()}
    for k, v in rows:
        earlier = [w for kk, w in rows if kk < k and w is not None]
        assert got[(k, v)] == (max(earlier) if earlier else None)


def test_prefix_max_before_moves_rows_only_to_their_bucket(spark):
    df = spark.range(100).selectExpr("id as k", "id % 7 as v")
    plan = prefix_max_before(df, "k", "v", "hw")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_bucket" in plan and ", k#" not in "".join(x for x in plan.splitlines() if "hashpartitioning" in x)


def test_prefix_max_before_makes_more_tasks_of_more_rows(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_OF_TASK", 20)
    rows = [(k // 2, k * 37 % 101) for k in range(-100, 100)] + [(2 ** 40, 7), (2 ** 60, None)]
    df = spark.createDataFrame(rows, "k long, v int")
    found = prefix_max_before(df, "k", "v", "hw")
    assert re.search(r"hashpartitioning\(_bucket#\d+, 11\)", found._jdf.queryExecution().executedPlan().toString())
    expected = [(k, v, max((w for kk, w in rows if kk < k and w is not None), default=None)) for k, v in rows]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_prefix_max_before_of_no_rows_and_of_rows_without_order(spark):
    assert prefix_max_before(spark.createDataFrame([], "k long, v int"), "k", "v", "hw").count() == 0
    assert prefix_max_before(spark.createDataFrame([(None, 1), (None, 2)], "k long, v int"), "k", "v", "hw").count() == 2
    found = prefix_max_before(spark.createDataFrame([(None, 5), (1, 3), (2, 9), (3, 1)], "k long, v int"), "k", "v", "hw").filter("k is not null")
    assert sorted(map(tuple, found.collect())) == [(1, 3, 5), (2, 9, 5), (3, 1, 9)]
