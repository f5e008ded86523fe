"""Plans that are said to be the best ones, against every possible plan of small cases."""

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from cafeflow.operators import change_points, cover, customers, ordering
from tests.conftest import make_df

D = dt.date
T = dt.datetime


def test_assignment_fills_most_places_at_least_cost():
    rng = random.Random(4)
    for _ in range(300):
        places, people = rng.randrange(1, 5), "abcde"[:rng.randrange(0, 6)]
        costs = [{p: rng.randrange(1, 20) for p in people if rng.random() < 0.6} for _ in range(places)]
        takers = cover.cheapest_assignment(costs)
        chosen = [t for t in takers if t]
        assert len(set(chosen)) == len(chosen) and all(t is None or t in c for t, c in zip(takers, costs))
        options = [plan for plan in itertools.product(*[[None, *c] for c in costs]) if len({p for p in plan if p}) == sum(p is not None for p in plan)]
        best = min((sum(p is None for p in plan), sum(c[p] for p, c in zip(plan, costs) if p)) for plan in options)
        assert (takers.count(None), sum(c[t] for t, c in zip(takers, costs) if t)) == best


def test_open_places_go_to_the_cheapest_who_are_free(spark):
    shift = make_df(spark, "shift", [("A", "Monday", "07:00:00", "13:00:00"), ("B", "Monday", "13:00:00", "17:00:00"),
                                     ("C", "Monday", "12:00:00", "14:00:00"), ("N", "Sunday", "20:00:00", "01:00:00")])
    staff = make_df(spark, "staff", [("s1", "Ann", None, "Barista", Decimal("10.00")), ("s2", "Bo", None, "Barista", Decimal("12.00")),
                                     ("s3", "Cy", None, "Barista", None), ("s4", "Di", None, "Barista", Decimal("1.00"))])
    rota = make_df(spark, "rota", [(1, "R", "2024-01-01", "A", "s1"), (2, "R", "2024-01-01", "B", "s2"), (3, "R", "2024-01-01", "B", "s2"),
                                   (4, "R", "2024-01-01", "A", "s3"), (5, "R", "2024-01-07", "N", "s4"), (6, "R", "2024-01-01", "A", "gone")])
    rows = {(r.date, r.shift_id, r.place): (r.staff_id, r.wage_cost) for r in cover.open_shift_cover(rota, shift, staff, limit_hours=11).collect()}
    # Monday's second place in B and both in C: Di is free all day, Ann until 13:00 is at work, Bo from 13:00 on.
    assert set(rows) == {(D(2024, 1, 1), "B", 2), (D(2024, 1, 1), "C", 1), (D(2024, 1, 1), "C", 2), (D(2024, 1, 7), "N", 2)}
    assert rows[D(2024, 1, 1), "B", 2] == ("s1", 40.0)
    assert sorted([rows[D(2024, 1, 1), "C", 1], rows[D(2024, 1, 1), "C", 2]], key=str) == [("s4", 2.0), (None, None)]
    assert rows[D(2024, 1, 7), "N", 2] == ("s2", 60.0)
    assert cover.open_shift_cover(rota.limit(0), shift, staff).count() == 0


@pytest.mark.parametrize("pack", [1, 3, 10])
def test_deliveries_cost_least_of_all_plans(pack):
    rng = random.Random(pack)
    for _ in range(60):
        needs, stock = [rng.randrange(0, 9) for _ in range(6)], rng.randrange(0, 20)
        order, unit = rng.choice([1.0, 5.0, 40.0]), rng.choice([0.1, 1.0])
        cost, plan = ordering.cheapest_deliveries(needs, stock, pack, order, unit)

        def total(packs):
            left, paid = stock, 0.0
            for n, need in zip(packs, needs):
                left += n * pack - need
                paid += order * (n > 0) + unit * left
                if left < 0:
                    return math.inf
            return paid

        most = -(-max(0, sum(needs) - stock) // pack)
        every = min(total(p) for p in itertools.product(range(most + 1), repeat=6) if sum(p) <= most) if most <= 4 else None
        packs = [dict(plan).get(day, 0) for day in range(6)]
        assert total(packs) == pytest.approx(cost) and (every is None or cost == pytest.approx(every))


def test_schedule_names_why_nothing_is_ordered(spark):
    # Two Mondays with 10 and 5 units sold: 8 a Monday. The next Monday is seven days after the last sale.
    lines = make_df(spark, "order_lines", [(1, "O1", T(2024, 1, 1, 8), "It1", 10, "Ann", "in"), (2, "O2", T(2024, 1, 8, 8), "It1", 5, "Ann", "in"),
                                           (2, "O2", T(2024, 1, 8, 8), "It1", 5, "Ann", "in")])
    menu = make_df(spark, "menu_items", [("It1", "S1", "Latte", "Hot", "Small", Decimal("3.00"))])
    recipe = make_df(spark, "recipe", [(1, "S1", "milk", 1), (2, "S1", "ice", 1), (3, "S1", "dust", 1)])
    ingredients = make_df(spark, "ingredients", [("milk", "Milk", 5, "ml", Decimal("1.00")), ("ice", "Ice", 5, "ml", Decimal("1.00")),
                                                 ("tea", "Tea", 5, "ml", Decimal("1.00")), ("dust", "Dust", None, "ml", Decimal("1.00"))])
    stock = make_df(spark, "inventory", [("1", "ice", 20), ("2", "milk", -3)])
    rows = {r.ing_id: r for r in ordering.ingredient_order_schedule(lines, menu, recipe, ingredients, stock, horizon=8, order_cost=1, holding_rate=0).collect()}
    assert {i: r.status for i, r in rows.items()} == {"milk": "order", "ice": "enough", "tea": "unused", "dust": "unknown"}
    assert sum(d.packs for d in rows["milk"].deliveries) == 2 and rows["milk"].deliveries[0].delivery_date <= D(2024, 1, 15)
    assert rows["milk"].total_cost == 1 and rows["dust"].total_cost is None and rows["ice"].deliveries == []


def test_stretches_are_the_best_cut():
    rng = np.random.default_rng(2)
    for n in (1, 3, 5, 8, 11):
        for _ in range(15):
            series = rng.integers(0, 6, n).astype(float) + 8 * (np.arange(n) > n // 2)
            penalty = 3 * math.log(n) * (np.diff(series) ** 2).mean() / 2 if n > 1 else 0.0

            def cost(cuts):
                return sum(((series[a:b] - series[a:b].mean()) ** 2).sum() + penalty for a, b in cuts)

            ways = [list(zip([0, *inner], [*inner, n])) for k in range(n) for inner in itertools.combinations(range(1, n), k)]
            allowed = [w for w in ways if all(b - a >= 2 for a, b in w)] or [[(0, n)]]
            best = min(cost(w) for w in allowed)
            found = change_points.best_stretches(series, 2)
            assert cost(found) == pytest.approx(best) and len(found) == min(len(w) for w in allowed if cost(w) <= best + 1e-9)


def test_names_one_slip_apart_are_all_found(spark):
    def one_slip(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))

    rng = random.Random(6)
    names = ["".join(rng.choices("abé", k=rng.randrange(1, 6))) for _ in range(150)] + ["Daløur", "dalour ", None, " ", "", "x" * 400, "x" * 401]
    lines = make_df(spark, "order_lines", [(i, "O", T(2024, 1, 1), "It1", 1, n, "in") for i, n in enumerate(names)])
    counts = {}
    for n in names:
        key = customers.name_key_text(n)
        if key:
            counts[key] = counts.get(key, 0) + 1
    want = sorted((a, b, counts[a], counts[b]) for a in counts for b in counts if a < b and one_slip(a, b))
    assert sorted(map(tuple, customers.customer_name_typos(lines).collect())) == want
