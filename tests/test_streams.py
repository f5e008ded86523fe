"""Streams on small invented tables: late lines, copies and visits of a busy name."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from cafeflow.streaming import jobs
from tests.conftest import make_df

T = dt.datetime


def land(spark, folder, *batches):
    for rows in batches:  # one file for each batch, in order
        make_df(spark, "order_lines", rows).coalesce(1).write.mode("append").parquet(folder)


def test_lines_days_late_count_once_in_every_stream(spark, tmp_path):
    new, old, older = T(2024, 3, 31, 8, 10), T(2024, 3, 28, 8, 10), T(2024, 3, 1, 8, 10)
    first, late = (1, "O1", new, "It001", 1, "Ann", "in"), (2, "O2", old, "It001", 2, "Ann", "in")
    land(spark, str(tmp_path / "in"), [first, first], [late], [(3, "O3", older, "It001", 3, "Ann", "in"), late, first], [late])
    menu = make_df(spark, "menu_items", [("It001", "SKU1", "Latte", "Hot", "Small", Decimal("3.00"))])
    hourly = jobs.run_hourly_revenue(spark, str(tmp_path / "in"), menu, str(tmp_path / "hourly")).collect()
    assert sorted((r.window_start, r.lines, r.revenue) for r in hourly) == [
        (T(2024, 3, 1, 8), 1, Decimal("9.00")), (T(2024, 3, 28, 8), 1, Decimal("6.00")), (T(2024, 3, 31, 8), 1, Decimal("3.00"))]
    counts = jobs.run_daypart_counts(spark, str(tmp_path / "in"), str(tmp_path / "dayparts")).collect()
    assert sorted(r.order_count for r in counts) == [1, 1, 1]
    visits = jobs.run_customer_visits(spark, str(tmp_path / "in"), str(tmp_path / "visits")).collect()
    assert sorted(r.visit_start for r in visits) == [older, old, new]
    recipe = make_df(spark, "recipe", [(1, "SKU1", "ING001", 10)])
    ingredients = make_df(spark, "ingredients", [("ING001", "Milk", 100, "ml", Decimal("1.00"))])
    stock = make_df(spark, "inventory", [("I1", "ING001", 1)])
    used = jobs.run_stock_depletion(spark, str(tmp_path / "in"), menu, recipe, ingredients, stock, str(tmp_path / "stock")).first()
    assert (used.total_usage, used.depleted_on) == (60, None)


def streamed_columns(monkeypatch, run, *args) -> list[str]:
    """Columns of the stream that a job starts, without running it."""
    found = []
    monkeypatch.setattr(jobs, "start", lambda stream, *rest, **kw: found.extend(stream.columns))
    run(*args)
    return found


def test_hourly_revenue_shuffles_only_what_it_sums(spark, tmp_path, monkeypatch):
    land(spark, str(tmp_path / "in"), [(1, "O1", T(2024, 3, 1, 8, 10), "It001", 1, "Ann", "in")])
    args = spark, str(tmp_path / "in"), make_df(spark, "menu_items", []), str(tmp_path / "out")
    assert streamed_columns(monkeypatch, jobs.run_hourly_revenue, *args) == ["row_id", "hour", "item_id", "quantity"]


def test_daypart_counts_shuffle_only_what_they_group_by(spark, tmp_path, monkeypatch):
    land(spark, str(tmp_path / "in"), [(1, "O1", T(2024, 3, 1, 8, 10), "It001", 1, "Ann", "in")])
    args = spark, str(tmp_path / "in"), str(tmp_path / "out")
    assert streamed_columns(monkeypatch, jobs.run_daypart_counts, *args) == ["row_id", "sale_date", "order_period"]


def test_daypart_counts_of_copies_and_lines_without_time(spark, tmp_path):
    lines = [(i, "O1", at, "none", None, None, None) for i, at in enumerate((T(2024, 3, 1, 5), T(2024, 3, 1, 10, 59, 59), T(2024, 3, 1, 11), T(2024, 3, 2, 0), None))]
    land(spark, str(tmp_path / "in"), lines + lines[:1], lines)
    found = jobs.run_daypart_counts(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files_per_batch=1).collect()
    assert sorted((r.sale_date.day, r.order_period, r.order_count) for r in found) == [(1, "Morning", 2), (1, "Other", 1), (2, "Other", 1)]


def test_hourly_revenue_of_lines_without_time_price_or_quantity(spark, tmp_path):
    at = T(2024, 3, 1, 8, 59, 59)
    lines = [(1, "O1", at, "It001", None, None, None), (2, "O1", at, "none", 1, "Ann", "in"), (3, "O1", None, "It001", 1, "Ann", "in"),
             (4, "O2", T(2024, 3, 1, 9), "It001", 2, "", "out"), (5, "O3", T(2024, 3, 1, 10), "none", 1, "Ann", "in")]
    land(spark, str(tmp_path / "in"), lines + lines[:1], lines)
    menu = make_df(spark, "menu_items", [("It001", "SKU1", "Latte", "Hot", "Small", Decimal("3.00"))])
    found = jobs.run_hourly_revenue(spark, str(tmp_path / "in"), menu, str(tmp_path / "out"), max_files_per_batch=1).collect()
    assert sorted((r.window_start.hour, r.lines, r.priced_lines, r.revenue) for r in found) == [
        (8, 2, 1, None), (9, 1, 1, Decimal("6.00")), (10, 1, 0, None)]


def test_hours_follow_the_wall_clock_in_any_time_zone(spark):
    batch = make_df(spark, "order_lines", [(1, "O1", T(2024, 3, 10, 2, 30), "It001", 1, "Ann", "in")])
    menu = make_df(spark, "menu_items", [])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks skip this hour
        assert jobs.hourly_partial(batch, menu).first().window_start == T(2024, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_name_with_lines_every_minute_is_one_visit(spark, tmp_path):
    start = T(2024, 1, 1)
    rows = [(i, f"O{i // 2}", start + dt.timedelta(minutes=i), "It001", 1, "Ann", "in") for i in range(3000)]
    gap = [(5000, "O9999", start + dt.timedelta(minutes=3000 + 31), "It001", 1, "Ann", "in")]
    land(spark, str(tmp_path / "in"), rows[1500:], gap, rows[:1500])
    summary = jobs.run_visit_summary(spark, str(tmp_path / "in"), str(tmp_path / "out")).first()
    assert (summary.visits, summary.mean_lines, round(summary.mean_gap_hours * 60)) == (2, 1500.5, 32)
    slices = spark.read.parquet(str(tmp_path / "out" / "slices"))
    found = jobs.visits(slices, 1800).orderBy("visit_start").collect()
    assert [(r.lines, r.orders) for r in found] == [(3000, 1500), (1, 1)]
    assert slices.select(F.max("lines")).first()[0] <= 2


def test_visits_count_copies_and_orders_once_without_a_record_of_every_line(spark, tmp_path):
    day = dt.datetime(2024, 1, 1, 8)
    at = [(i, "O1", day + dt.timedelta(minutes=m), "It001", 1, "Ann", "in") for i, m in enumerate((0, 25, 50, 120))]
    land(spark, str(tmp_path / "in"), at[:2] + at[:1], at[1:3], at[3:] + at[:1])
    found = jobs.run_customer_visits(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files_per_batch=1).orderBy("visit_start").collect()
    assert [(r.lines, r.orders) for r in found] == [(3, 1), (1, 1)]
    assert not os.path.exists(tmp_path / "out" / "checkpoint" / "state")


def test_visits_count_lines_whose_row_ids_lie_far_apart(spark, tmp_path):
    day = dt.datetime(2024, 1, 1, 8)
    lines = [(i, order, day, "It001", 1, "Ann", "in") for i, order in ((-1, "O1"), (0, "O1"), (63, "O1"), (64, "O2"), (2 ** 62, "O2"))]
    land(spark, str(tmp_path / "in"), lines, lines[2:])
    found = jobs.run_customer_visits(spark, str(tmp_path / "in"), str(tmp_path / "out"), max_files_per_batch=1).collect()
    assert [(r.lines, r.orders) for r in found] == [(5, 2)]
    assert jobs.run_visit_summary(spark, str(tmp_path / "in"), str(tmp_path / "summary"), max_files_per_batch=1).first().mean_lines == 5


def test_an_order_counts_once_in_each_visit_it_reaches(spark):
    day = dt.datetime(2024, 1, 1, 8)
    lines = [(i, order, day + dt.timedelta(minutes=m), "It001", 1, "Ann", "in")
             for i, (order, m) in enumerate((("O1", 0), ("O2", 5), ("O1", 31), ("O3", 32), ("O1", 100), ("O1", 121), ("O2", 122)))]
    found = jobs.visits(jobs.visit_slices(make_df(spark, "order_lines", lines), 1800), 1800).orderBy("visit_start").collect()
    assert [(r.lines, r.orders) for r in found] == [(4, 3), (3, 2)]


def test_visits_follow_the_wall_clock_in_any_time_zone(spark):
    lines = make_df(spark, "order_lines", [(i, "O1", t, "It001", 1, "Ann", "in") for i, t in enumerate((T(2024, 3, 10, 1, 50), T(2024, 3, 10, 3, 10)))])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # its clocks skip an hour between the two
        found = jobs.visits(jobs.visit_slices(lines, 1800), 1800)
        assert found.count() == 2 and round(jobs.visit_summary(found).first().mean_gap_hours * 60) == 80
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
