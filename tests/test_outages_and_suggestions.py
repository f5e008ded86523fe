"""Menu outages, restated revenue and suggested items, against cases worked out by hand and plain rules."""

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest

from cafeflow.operators import outages, restatements, suggestions
from cafeflow.plans import reports
from cafeflow.sources.tables import Tables
from tests.conftest import make_df

T = dt.datetime
MENU = [("A", "a", "Latte", "Hot", "Small", Decimal("2.00")), ("B", "b", "Cocoa", "Hot", "Small", Decimal("3.00")),
        ("C", "c", "Mug", "Merchandise", "One Size", None), ("D", "d", "Tea", "Tea", "Small", Decimal("1.00"))]


def test_an_item_that_stops_lets_other_stock_last_longer(spark):
    lines = [(1, "O1", T(2024, 1, 1, 8), "A", 10, "Ann", "in"), (2, "O2", T(2024, 1, 1, 9), "B", 10, "Bo", "in"), (2, "O2", T(2024, 1, 1, 9), "B", 10, "Bo", "in"),
             (3, "O3", T(2024, 1, 1, 9), "C", 1, None, None), (4, "O4", None, "D", 5, None, None), (5, "O5", T(2024, 1, 1, 9), "D", -5, None, None)]
    recipe = [(1, "a", "milk", 1), (2, "b", "milk", 1), (3, "b", "cocoa", 2), (4, "a", "beans", 1), (5, "b", "unknown", 1), (6, "a", "cocoa", None)]
    ingredients = [("milk", "Milk", 10, "ml", None), ("cocoa", "Cocoa", 20, "grams", None), ("beans", "Beans", None, "grams", None)]
    stock = [("1", "milk", 10), ("2", "cocoa", 2), ("3", "beans", 1)]
    got = outages.menu_outage_forecast(make_df(spark, "order_lines", lines), make_df(spark, "menu_items", MENU), make_df(spark, "recipe", recipe),
                                       make_df(spark, "ingredients", ingredients), make_df(spark, "inventory", stock), horizon=10)
    # 40 grams of cocoa last 2 days at 20 a day. By then 40 of 100 ml of milk are used; the other 60 last 6 days at 10 a day.
    assert {r.item_id: tuple(r)[1:] for r in got.collect()} == {
        "A": (10.0, 8.0, "milk", 40.0), "B": (10.0, 2.0, "cocoa", 240.0), "C": (1.0, None, None, None)}


def test_ingredients_that_run_out_together_stop_items_in_text_order():
    third = Fraction(1, 3)
    use = {"A": {"y": third, "x": 2 * third}, "B": {"y": third}}
    assert outages.outages(use, {"A": {"x", "y"}, "B": {"y"}}, {"x": 2, "y": 2}) == {"A": (3, "x"), "B": (3, "y")}
    assert outages.outages(use, {"A": {"x", "y"}, "B": {"y"}}, {"x": 0, "y": -1}) == {"A": (0, "x"), "B": (0, "y")}


def test_outages_use_exactly_the_stock_there_is():
    rng = random.Random(3)
    for _ in range(300):
        ings = "uvwxyz"[:rng.randrange(1, 7)]
        use = {i: {g: Fraction(rng.randrange(1, 9), 7) for g in ings if rng.random() < 0.5} for i in range(6)}
        stock = {g: rng.randrange(-1, 40) for g in ings if rng.random() < 0.9}
        ends = outages.outages(use, {i: set(parts) for i, parts in use.items()}, stock)
        for item, parts in use.items():
            assert item in ends or not parts.keys() & stock.keys()
        for ing, units in stock.items():
            users = [i for i in use if ing in use[i]]
            spent = sum(use[i][ing] * ends[i][0] for i in users)
            assert spent <= max(units, 0)
            if any(ends[i][1] == ing for i in users):  # it stopped an item, so it was used up at that moment, along with its last users
                assert spent == max(units, 0) and max(ends[i][0] for i in users) == next(ends[i][0] for i in users if ends[i][1] == ing)


def test_no_sales_give_no_outages(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    assert outages.menu_outage_forecast(t.order_lines.limit(0), t.menu_items, t.recipe, t.ingredients, t.inventory).isEmpty()


def feed_row(name: str, line: int, row_id: int, day: str, item: str, quantity: int) -> tuple:
    return (name, line, str(row_id), "O", f"{day} 10:00:00", item, str(quantity), None, "in")


def test_restated_revenue_follows_the_greatest_file_name(spark):
    stored = [(1, "O", T(2024, 1, 1, 8), "A", 1, None, None), (1, "O", T(2024, 1, 1, 8), "A", 1, None, None), (2, "O", None, "A", 1, None, None)]
    feed = [feed_row("till_02_20240105_1.csv", 2, 1, "2024-01-01", "A", 3), feed_row("till_02_20240105_1.csv", 3, 1, "2024-01-01", "A", 4),
            feed_row("till_01_20240106_1.csv", 2, 1, "2024-01-01", "A", 9),  # later, but of a smaller name: changes nothing
            feed_row("till_03_20240107_1.csv", 2, 1, "2024-01-02", "A", 4), feed_row("till_03_20240107_1.csv", 3, 2, "2024-01-02", "gone", 4),
            feed_row("till_04_20240108_1.csv", 2, 2, "2024-01-02", "gone", 7)]  # unknown items have no revenue to restate
    got = restatements.revenue_restatements(make_df(spark, "order_lines", stored), make_df(spark, "order_feed", feed), make_df(spark, "menu_items", MENU))
    d = dt.date
    assert sorted(tuple(r) for r in got.collect()) == [
        (d(2024, 1, 5), d(2024, 1, 1), 1, 1, Decimal("2.00"), Decimal("8.00")),
        (d(2024, 1, 7), d(2024, 1, 1), 1, 0, Decimal("8.00"), Decimal("0.00")),
        (d(2024, 1, 7), d(2024, 1, 2), 0, 2, Decimal("0.00"), Decimal("8.00"))]


def test_suggestions_are_untried_menu_items(spark, data_root):
    folder = os.path.join(data_root, "odd")
    t = Tables(spark, folder)
    menu = {r[0] for r in t.menu_items.select("item_id").collect()}
    bought = {}
    for name, item in t.order_lines.filter("cust_name is not null").select("cust_name", "item_id").collect():
        if item in menu:
            bought.setdefault(name, set()).add(item)
    got = {}
    for name, rank, item in sorted(tuple(r) for r in reports.customer_item_suggestions(spark, folder, n=60).collect()):
        got.setdefault(name, []).append(item)
        assert rank == len(got[name])
    assert got.keys() == {name for name, items in bought.items() if items != menu}
    for name, items in got.items():
        assert len(items) == len(set(items)) == min(60, len(menu - bought[name])) and not bought[name] & set(items)


@pytest.mark.parametrize("n", [1, 3])
def test_suggestions_follow_lasting_tastes(spark, n):
    """Made-up customers like one of four kinds of items; what sells best says little about them."""
    rng = random.Random(5)
    items = [f"I{i:02}" for i in range(40)]
    menu = make_df(spark, "menu_items", [(i, i, i, "Hot", "Small", Decimal("1.00")) for i in items])
    weights = [[(9 if i % 4 == kind else 1) / (1 + i // 4) for i in range(40)] for kind in range(4)]
    rows, later = [], {}
    for c in range(400):
        for k, item in enumerate(rng.choices(items, weights[c % 4], k=20)):
            rows.append((len(rows), "O", T(2024, 1, 1 + k, 8), item, 1, f"c{c}", "in"))
            if k >= 12:
                later.setdefault(f"c{c}", set()).add(item)
    lines = make_df(spark, "order_lines", rows)
    got = suggestions.customer_item_suggestions(lines, menu, n=n, before=dt.date(2024, 1, 13)).collect()
    early = [r for r in rows if r[2] < T(2024, 1, 13)]
    sold = [item for item, _ in Counter(r[3] for r in early).most_common()]
    tried = {f"c{c}": {r[3] for r in early if r[5] == f"c{c}"} for c in range(400)}
    best_sellers = [(c, i) for c in tried for i in [i for i in sold if i not in tried[c]][:n]]
    hits = sum(r.item_id in later[r.cust_name] for r in got)
    assert len(got) == 400 * n and hits > 1.2 * sum(i in later[c] for c, i in best_sellers)
