"""Forecasts and learned customer reports, measured on held-out data."""

import datetime as dt
import os

import pyspark.sql.functions as F

from cafeflow.operators import forecasting
from cafeflow.sources.tables import Tables


def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def test_item_forecast_beats_same_weekday_last_week(spark, data_root):
    t = tables(spark, data_root)
    first = dt.date(2024, 12, 2)
    daily = forecasting.daily_item_units(t.order_lines, t.menu_items)
    fc = forecasting.item_demand_forecast(t.order_lines, t.menu_items, first_day=first, horizon_days=28)
    actual = daily.filter((F.col("sale_date") >= F.lit(first)) & (F.col("sale_date") < F.lit(first + dt.timedelta(28))))
    naive = daily.select("item_id", F.date_add("sale_date", 7).alias("forecast_date"), F.col("units").alias("naive"))
    joined = (fc.join(actual.withColumnRenamed("sale_date", "forecast_date"), ["item_id", "forecast_date"], "full")
              .join(naive, ["item_id", "forecast_date"], "left").fillna(0, ["units", "forecast_units", "naive"]))
    r = joined.agg(F.sum(F.abs(F.col("units") - F.col("forecast_units"))).alias("e"),
                   F.sum(F.abs(F.col("units") - F.col("naive"))).alias("n"), F.sum("units").alias("u")).first()
    assert r.e / r.u < r.n / r.u
    assert r.e / r.u < 0.8


def test_ingredient_forecast_runs_down_stock(spark, data_root):
    t = tables(spark, data_root)
    fc = forecasting.ingredient_demand_forecast(t.order_lines, t.menu_items, t.recipe, t.ingredients, t.inventory,
                                                horizon_days=14)
    rows = fc.filter(F.col("stock_units").isNotNull()).collect()
    assert rows and all(r.forecast_usage >= 0 for r in rows)
    by_ing = {}
    for r in sorted(rows, key=lambda r: r.forecast_date):
        by_ing.setdefault(r.ing_id, []).append(r.projected_stock)
    assert all(all(a >= b for a, b in zip(s, s[1:])) for s in by_ing.values())


def test_item_forecast_covers_every_recent_item_and_day(spark, data_root):
    t = tables(spark, data_root)
    fc = forecasting.item_demand_forecast(t.order_lines, t.menu_items, first_day=dt.date(2024, 12, 2), horizon_days=14)
    rows = fc.collect()
    items = {r.item_id for r in rows}
    assert len(rows) == 14 * len(items)
    assert all(r.forecast_units >= 0 for r in rows)
    assert {r.forecast_date for r in rows} == {dt.date(2024, 12, 2) + dt.timedelta(d) for d in range(14)}


def test_staffing_forecast_flags_shifts_below_need(spark, data_root):
    t = tables(spark, data_root)
    fc = forecasting.shift_staffing_forecast(t.order_lines, t.menu_items, t.rota, t.shift,
                                             first_day=dt.date(2024, 12, 2), horizon_days=14).collect()
    assert fc and all(r.staff_needed >= 1 for r in fc)
    assert all(r.understaffed == (r.rostered < r.staff_needed) for r in fc)
    assert all(dt.date(2024, 12, 2) <= r.forecast_date < dt.date(2024, 12, 16) for r in fc)


def test_forecasts_cover_every_item_and_scheduled_shift(spark, data_root):
    t = tables(spark, data_root)
    items = forecasting.item_demand_forecast(t.order_lines, t.menu_items, horizon_days=14)
    assert items.count() == t.menu_items.count() * 14 and items.filter("forecast_units is null or forecast_units < 0").count() == 0
    shifts = forecasting.shift_staffing_forecast(t.order_lines, t.menu_items, t.rota, t.shift, horizon_days=14)
    assert shifts.count() == t.shift.count() * 2  # every weekly slot twice in two weeks
    assert shifts.filter("forecast_lines is null or staff_needed < 1").count() == 0


def test_backtest_beats_its_baseline_and_holds_every_series(spark, data_root):
    t = tables(spark, data_root)
    found = forecasting.forecast_backtest(t.order_lines, t.menu_items, t.shift)
    errors = {r.kind: r for r in found.groupBy("kind").agg(
        F.count("*").alias("n"), F.sum((F.col("actual") - F.col("forecast")) ** 2).alias("forecast"),
        F.sum((F.col("actual") - F.col("baseline")) ** 2).alias("baseline"), F.sum("actual").alias("actual")).collect()}
    assert errors["item"].n == t.menu_items.count() * 28 and errors["shift"].n == t.shift.count() * 4
    assert all(r.forecast < r.baseline and r.actual > 0 for r in errors.values())
