"""Demand forecasts: items, ingredients and shift staffing.

Method (per series, all in grouped aggregates): every day of the sales history
counts, with a weight that halves every ``half_life`` weeks, and days without
sales count as zero. The forecast for a weekday is its weighted mean, scaled by
a damped trend: the slope between the weighted mean and one that forgets three
times as slowly. Series are independent, so the work spreads over the series
key; no series is ever gathered whole into one task beyond its weekday sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cafeflow.functions.columns import attach_scalars
from cafeflow.plans.model import distinct_lines, priced_sales, rota_dates, shift_sales, stock_units


def _first_day(daily: DataFrame, date_col: str, first_day) -> DataFrame:
    if first_day is not None:
        day = first_day if isinstance(first_day, dt.date) else dt.date.fromisoformat(str(first_day))
        return daily.sparkSession.range(1).select(F.lit(day).alias("_first"))
    return daily.agg(F.date_add(F.max(date_col), 1).alias("_first"))


def _weight(age_weeks, half_life: float):
    return F.pow(F.lit(0.5), age_weeks / half_life)


def seasonal_trend_forecast(daily: DataFrame, keys: list[str], date_col: str, value_col: str, series: DataFrame, first_day=None,
                            half_life: float = 12.0, horizon_days: int = 28, damping: float = 0.2) -> DataFrame:
    """Forecast ``value_col`` for every row of ``series`` (distinct ``keys``) for ``horizon_days`` days from ``first_day``.

    ``daily`` holds one row per key and date with a value (missing dates are
    zero). A series without sales is forecast at zero. Returns keys,
    forecast_date, forecast, level, slope.
    """
    slow = 3 * half_life
    past = attach_scalars(daily, _first_day(daily, date_col, first_day)).filter(F.col(date_col) < F.col("_first"))
    age = F.floor((F.datediff("_first", F.col(date_col)) - 1) / 7)
    span = past.agg(F.max(age).alias("_weeks"), F.max("_first").alias("_first"))
    per_dow = past.groupBy(*keys, F.dayofweek(date_col).alias("_dow")).agg(
        F.sum(F.col(value_col) * _weight(age, half_life)).alias("_fast"), F.sum(F.col(value_col) * _weight(age, slow)).alias("_slow"))
    per_key = per_dow.groupBy(*keys).agg(F.sum("_fast").alias("_fast"), F.sum("_slow").alias("_slow"),
                                         F.map_from_entries(F.collect_list(F.struct("_dow", "_fast"))).alias("_by_dow"))

    def weeks(life: float):  # total weight of the weeks in the history
        return (1 - _weight(F.col("_weeks") + 1, life)) / (1 - _weight(F.lit(1.0), life))

    def mean_age(life: float):  # in days, of a long history
        return 7.0 / (2 ** (1 / life) - 1)

    model = (attach_scalars(series.join(per_key, keys, "left"), span)
             .withColumn("level", F.coalesce(F.col("_fast") / weeks(half_life) / 7, F.lit(0.0)))
             .withColumn("slope", (F.col("level") - F.coalesce(F.col("_slow") / weeks(slow) / 7, F.lit(0.0))) / (mean_age(slow) - mean_age(half_life))))
    ahead = model.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))).alias("_h"))
    day = F.date_add("_first", F.col("_h"))
    usual = F.coalesce(F.try_element_at("_by_dow", F.dayofweek(day)), F.lit(0.0)) / weeks(half_life)
    trend = F.coalesce(F.try_divide(damping * F.col("slope") * (mean_age(half_life) + F.col("_h")), F.col("level")), F.lit(0.0))
    return ahead.select(*keys, day.alias("forecast_date"), F.greatest(F.lit(0.0), usual * (1 + trend)).alias("forecast"), "level", "slope")


def daily_item_units(order_lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    sales = priced_sales(order_lines, menu_items, timed=True)
    return sales.groupBy("item_id", F.to_date("created_at").alias("sale_date")).agg(F.sum("quantity").alias("units"))


def item_demand_forecast(order_lines: DataFrame, menu_items: DataFrame, first_day=None, half_life: float = 12.0,
                         horizon_days: int = 28) -> DataFrame:
    """Daily units of every menu item for the next ``horizon_days`` days, zero for items that do not sell."""
    fc = seasonal_trend_forecast(daily_item_units(order_lines, menu_items), ["item_id"], "sale_date", "units",
                                 menu_items.select("item_id").distinct(), first_day, half_life, horizon_days)
    return (fc.join(menu_items.select("item_id", "item_name"), "item_id")
            .select("item_id", "item_name", "forecast_date", F.col("forecast").alias("forecast_units"),
                    F.col("level").alias("mean_daily_units"), F.col("slope").alias("daily_trend")))


def ingredient_demand_forecast(order_lines: DataFrame, menu_items: DataFrame, recipe: DataFrame, ingredients: DataFrame,
                               inventory: DataFrame, first_day=None, half_life: float = 12.0,
                               horizon_days: int = 28) -> DataFrame:
    """Daily use of each ingredient from the item forecast and recipes, with projected stock and stock-out date."""
    items = item_demand_forecast(order_lines, menu_items, first_day, half_life, horizon_days)
    use = (items.join(menu_items.select("item_id", "sku"), "item_id")
           .join(recipe.select(F.col("recipe_id").alias("sku"), "ing_id", F.col("quantity").alias("rq")), "sku")
           .groupBy("ing_id", "forecast_date").agg(F.sum(F.col("forecast_units") * F.col("rq")).alias("forecast_usage")))
    stock = stock_units(inventory, ingredients).select("ing_id", "ing_name", "ing_meas", "stock_units")
    per_ing = Window.partitionBy("ing_id")
    running = Window.partitionBy("ing_id").orderBy("forecast_date").rowsBetween(Window.unboundedPreceding, 0)
    proj = (use.join(stock, "ing_id")
            .withColumn("projected_stock", F.col("stock_units") - F.sum("forecast_usage").over(running)))
    return (proj.withColumn("stockout_date", F.min(F.when(F.col("projected_stock") < 0, F.col("forecast_date"))).over(per_ing))
            .select("ing_id", "ing_name", "ing_meas", "forecast_date", "forecast_usage", "stock_units",
                    "projected_stock", "stockout_date"))


def shift_staffing_forecast(order_lines: DataFrame, menu_items: DataFrame, rota: DataFrame, shift: DataFrame,
                            first_day=None, half_life: float = 12.0, horizon_days: int = 28,
                            lines_per_staff: float | None = None) -> DataFrame:
    """Forecast lines and revenue of every weekly shift on each coming date it is scheduled, and the staff needed.

    ``lines_per_staff`` defaults to the historical median of lines per rota row
    on a shift. Rostered staff for the forecast dates, where already planned,
    are shown beside the need.
    """
    pairs = shift_sales(priced_sales(order_lines, menu_items, timed=True), shift)
    per_shift = pairs.groupBy("shift_id", "sale_date").agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))
    slots = shift.select("shift_id").distinct()
    scheduled = shift.select("shift_id", F.col("day_of_week").alias("_day")).distinct()
    lines_fc = seasonal_trend_forecast(per_shift, ["shift_id"], "sale_date", "lines", slots, first_day, half_life, horizon_days)
    rev_fc = seasonal_trend_forecast(per_shift.withColumn("revenue", F.col("revenue").cast("double")), ["shift_id"],
                                     "sale_date", "revenue", slots, first_day, half_life, horizon_days)
    heads = rota_dates(rota).groupBy("shift_id", F.col("date").alias("sale_date")).agg(F.count(F.lit(1)).alias("heads"))
    if lines_per_staff is None:
        ratio = (per_shift.join(heads, ["shift_id", "sale_date"])
                 .agg(F.percentile_approx(F.col("lines") / F.col("heads"), 0.5, 10000).alias("_per_staff")))
    else:
        ratio = order_lines.sparkSession.range(1).select(F.lit(float(lines_per_staff)).alias("_per_staff"))
    fc = (lines_fc.select("shift_id", "forecast_date", F.col("forecast").alias("forecast_lines"))
          .join(rev_fc.select("shift_id", "forecast_date", F.col("forecast").alias("forecast_revenue")),
                ["shift_id", "forecast_date"])
          .join(scheduled, "shift_id").filter(F.date_format("forecast_date", "EEEE") == F.col("_day")).drop("_day"))
    planned = heads.withColumnRenamed("sale_date", "forecast_date").withColumnRenamed("heads", "rostered")
    return (attach_scalars(fc, ratio)
            .withColumn("staff_needed", F.greatest(F.lit(1), F.ceil(F.col("forecast_lines") / F.col("_per_staff"))).cast("long"))
            .join(planned, ["shift_id", "forecast_date"], "left")
            .withColumn("rostered", F.coalesce("rostered", F.lit(0)).cast("long"))
            .withColumn("understaffed", F.col("rostered") < F.col("staff_needed"))
            .drop("_per_staff"))


def forecast_backtest(order_lines: DataFrame, menu_items: DataFrame, shift: DataFrame, weeks: int = 4) -> DataFrame:
    """Forecasts for the last ``weeks`` weeks of every item and scheduled shift, made from earlier sales only.

    One row per series and held-out date with what happened (``actual``), the
    value ``weeks`` weeks before (``baseline``) and ``forecast``. Items are
    counted in units sold, shifts in lines within their times, on the menu or not.
    """
    days = 7 * weeks
    lines = distinct_lines(order_lines.filter(F.col("created_at").isNotNull())).withColumn("date", F.to_date("created_at"))
    first = lines.agg(F.date_sub(F.max("date"), days - 1).alias("_first")).first()._first
    if first is None:
        return lines.sparkSession.createDataFrame(
            [], "kind string, series_id string, date date, actual long, baseline long, forecast double")
    units = (lines.join(menu_items.select("item_id").distinct(), "item_id")
             .groupBy(F.col("item_id").alias("series_id"), "date").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("value")))
    in_shift = (shift_sales(lines.select("created_at"), shift).groupBy(F.col("shift_id").alias("series_id"), F.col("sale_date").alias("date"))
                .agg(F.count(F.lit(1)).alias("value")))
    slots = shift.select(F.col("shift_id").alias("series_id"), "day_of_week").distinct()

    def kind(name: str, daily: DataFrame, series: DataFrame) -> DataFrame:
        ahead = seasonal_trend_forecast(daily, ["series_id"], "date", "value", series, first, horizon_days=days)
        shifted = daily.select("series_id", F.date_add("date", days).alias("date"), F.col("value").alias("baseline"))
        return (ahead.withColumnRenamed("forecast_date", "date").join(daily.withColumnRenamed("value", "actual"), ["series_id", "date"], "left")
                .join(shifted, ["series_id", "date"], "left")
                .select(F.lit(name).alias("kind"), "series_id", "date", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
                        F.coalesce("baseline", F.lit(0)).cast("long").alias("baseline"), F.coalesce("forecast", F.lit(0.0)).alias("forecast")))

    items = kind("item", units, menu_items.select(F.col("item_id").alias("series_id")).distinct())
    shifts = (kind("shift", in_shift, slots.select("series_id").distinct()).join(slots, "series_id")
              .filter(F.date_format("date", "EEEE") == F.col("day_of_week")).select(items.columns))
    return items.union(shifts)
