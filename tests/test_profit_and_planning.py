"""Monthly profit, weekly shift reallocation and the stored daily item sales."""

import datetime as dt
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cafeflow.jobs import feed, item_sales
from cafeflow.operators import profit, reallocation
from cafeflow.plans import reports
from cafeflow.sources.tables import Tables
from tests.conftest import as_bag, make_df

T, D = dt.datetime, dt.date


def rows_of(spark, **tables):
    return {name: make_df(spark, name, rows) for name, rows in tables.items()}


def test_profit_counts_overnight_hours_once_and_keeps_months_without_sales(spark):
    t = rows_of(
        spark,
        order_lines=[(1, "O1", T(2024, 1, 1, 8), "It001", 2, "A", "in"), (1, "O1", T(2024, 1, 1, 8), "It001", 2, "A", "in"),
                     (2, "O1", T(2024, 1, 1, 8), "It002", 1, "A", "in"), (3, "O2", None, "It001", 9, "A", "in")],
        menu_items=[("It001", "S1", "Latte", "C", "S", Decimal("3.00")), ("It002", "S2", "Mug", "C", "S", Decimal("5.00"))],
        recipe=[(1, "S1", "I1", 10)], ingredients=[("I1", "Milk", 100, "ml", Decimal("2.00"))],
        shift=[("SH1", "Saturday", "20:00:00", "01:00:00")], staff=[("ST1", "Ann", "Lee", "Barista", Decimal("10.00")), ("ST2", "Bo", None, "Barista", None)],
        rota=[(1, "R1", "2024-02-03", "SH1", "ST1"), (2, "R2", "2024-02-03", "SH1", "ST1"), (3, "R3", "2024-02-03", "SH1", "ST2")])
    got = {(r.year, r.month): tuple(r)[2:] for r in profit.monthly_profit(**t).collect()}
    assert got[2024, 1] == (Decimal("11.00"), Decimal("5.00"), pytest.approx(0.4), 0.0, pytest.approx(10.6))
    assert got[2024, 2] == (Decimal("0.00"), Decimal("0.00"), 0.0, 50.0, -50.0)


def check_plan(plan, shift, limit):
    """All rules of a reallocation plan, checked one assignment at a time."""
    clock = {r.shift_id: [sum(int(x) * f for x, f in zip(t.split(":"), (3600, 60, 1))) for t in (r.start_time, r.end_time)] for r in shift.collect()}
    weeks = defaultdict(list)
    for r in plan:
        begin, end = clock[r.shift_id]
        day = r.date.weekday() * 86400
        weeks[r.date - dt.timedelta(r.date.weekday())].append((day + begin, day + end + (86400 if end <= begin else 0), r.staff_id, r.new_staff_id))
    moves = 0
    for rows in weeks.values():
        before, final, held = defaultdict(int), defaultdict(int), defaultdict(list)
        for b, e, old, new in rows:
            before[old] += e - b
            final[new] += e - b
            held[new].append((b, e))

        def fits(b, e, who, own):
            return sum(x < e and b < y for x, y in held[who]) == own

        given = defaultdict(int)
        for b, e, old, new in rows:
            if old != new:
                moves += 1
                given[old] = max(given[old], e - b)
                assert before[old] > limit and new in before and final[new] <= limit and fits(b, e, new, 1)
            elif final[old] > limit:
                assert not any(final[p] + e - b <= limit and fits(b, e, p, 0) for p in before if p != old)
        assert all(final[p] + longest > limit for p, longest in given.items())
    return moves


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_reallocation_keeps_every_rule(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    for hours in (25, 12):
        plan = reallocation.shift_reallocation_plan(t.rota, t.shift, t.staff, hours).collect()
        known = t.rota.join(t.shift, "shift_id", "left_semi").join(t.staff, "staff_id", "left_semi")
        assert len(plan) == len({(r.date, r.shift_id, r.staff_id) for r in plan}) == known.select("date", "shift_id", "staff_id").distinct().count()
        assert check_plan(plan, t.shift, hours * 3600) or folder == "odd"


def test_reallocation_splits_groups_of_alike_employees(spark, monkeypatch):
    monkeypatch.setattr(reallocation, "GROUP_ROWS", 4)
    shift = make_df(spark, "shift", [(f"SH{d}", day, "08:00:00", "16:00:00") for d, day in enumerate(("Monday", "Tuesday", "Wednesday", "Thursday"))])
    staff = make_df(spark, "staff", [(f"ST{i}", "A", "B", "Barista", None) for i in range(12)])
    # Seven people work four days (32 hours), five work Monday only.
    rows = [(f"2024-01-0{d + 1}", f"SH{d}", f"ST{i}") for i in range(12) for d in range(4 if i < 7 else 1)]
    rota = make_df(spark, "rota", [(n, "R", *r) for n, r in enumerate(rows)])
    plan = reallocation.shift_reallocation_plan(rota, shift, staff).collect()
    assert len(plan) == len(rows) and check_plan(plan, shift, 25 * 3600) == 7


def menu(spark):
    return make_df(spark, "menu_items", [("It001", "S1", "Latte", "C", "S", Decimal("3.00")), ("It002", "S2", "Mug", "C", "S", None),
                                         ("ab", "S3", "X", "C", "S", Decimal("1.00")), ("AB", "S4", "Y", "C", "S", Decimal("2.00"))])


def test_item_sales_repair_ids_that_fit_one_menu_item(spark):
    lines = make_df(spark, "order_lines", [
        (1, "O1", T(2024, 1, 1, 8), "It001", 2, "A", "in"), (2, "O1", T(2024, 1, 1, 9), "\tit001 ", 1, "A", "in"),
        (3, "O2", T(2024, 1, 1, 9), "IT002", 1, "A", "in"), (4, "O2", T(2024, 1, 1, 9), "Ab", 1, "A", "in"),
        (5, "O3", None, "AB", None, "A", "in")])
    got = {(r.sale_date, r.item_id): tuple(r)[2:] for r in item_sales.daily_item_sales(lines, menu(spark)).collect()}
    day = D(2024, 1, 1)
    assert got == {(day, "It001"): (2, 1, 1, 3, Decimal("9.00")), (day, "It002"): (1, 1, 1, 1, None),
                   (day, None): (1, 0, 1, 1, None), (None, "AB"): (1, 0, 1, None, None)}


def test_item_sales_file_by_file_and_after_a_stop_equal_one_run(spark, data_root, monkeypatch):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    names = [r[0] for r in t.order_feed.select("file_name").distinct().orderBy(F.desc("file_name")).collect()]
    once = as_bag(reports.refresh_item_sales(spark, os.path.join(data_root, "sf0.001")).collect())
    folder = tempfile.mkdtemp()
    middle = len(names) // 2
    for part in (names[:1], names[:middle]):
        item_sales.refresh_item_sales(t.order_lines, t.order_feed.filter(F.col("file_name").isin(part)), t.menu_items, folder)
    with monkeypatch.context() as stop:  # the run ends after the merge
        stop.setattr(item_sales, "daily_item_sales", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            item_sales.refresh_item_sales(t.order_lines, t.order_feed, t.menu_items, folder)
    for _ in range(2):
        assert as_bag(item_sales.refresh_item_sales(t.order_lines, t.order_feed, t.menu_items, folder).collect()) == once
    merged = feed.read_store(spark, os.path.join(folder, "lines"))
    assert as_bag(item_sales.daily_item_sales(merged, t.menu_items).collect()) == once
    assert sum(r[2] for r in once) == merged.count()
