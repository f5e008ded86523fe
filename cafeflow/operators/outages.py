"""Which menu items run out, when, and what the outage costs, without further deliveries.

Sales are summed per menu item by Spark. What follows works on the menu and its
recipes, which do not grow with sales: ingredients run out one after another,
and each that does slows the use of the others, so they are followed in order
of time in one task.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafeflow.functions.columns import attach_scalars
from cafeflow.plans.model import item_units, sale_dates, stock_units

OUTAGE = "item_id string, daily_units double, days_left double, stopped_by string, lost_revenue double"


def outages(use: dict[str, dict[str, Fraction]], stops: dict[str, set[str]], stock: dict[str, int]) -> dict[str, tuple[Fraction, str]]:
    """When each item stops and the ingredient that stops it; items that go on for ever are left out.

    ``use`` holds the daily use of each ingredient by each item, ``stops`` the
    ingredients an item cannot do without, ``stock`` what is there of each
    ingredient that can run out. Times are exact fractions, so ingredients that
    run out together are seen to do so.
    """
    left = {ing: Fraction(units) for ing, units in stock.items()}
    rate: dict[str, Fraction] = defaultdict(Fraction)
    for parts in use.values():
        for ing, units in parts.items():
            rate[ing] += units
    now, stopped = Fraction(0), {}
    gone = {ing for ing, units in left.items() if units <= 0}
    while True:
        for item in stops.keys() - stopped.keys():
            missing = stops[item] & gone
            if missing:
                stopped[item] = (now, min(missing))
                for ing, units in use[item].items():
                    rate[ing] -= units
        left = {ing: units for ing, units in left.items() if ing not in gone}
        lasts = {ing: units / rate[ing] for ing, units in left.items() if rate[ing] > 0}
        if not lasts:
            return stopped
        step = min(lasts.values())
        now += step
        gone = {ing for ing, days in lasts.items() if days == step}
        left = {ing: units - step * rate[ing] for ing, units in left.items()}


def menu_outage_forecast(order_lines: DataFrame, menu_items: DataFrame, recipe: DataFrame, ingredients: DataFrame,
                         inventory: DataFrame, horizon: int = 30) -> DataFrame:
    """Days until each sold menu item can no longer be made, the ingredient that stops it and the revenue then lost.

    Items sell steadily at their average daily units. An item stops for good
    when one of its ingredients is used up, and uses no other ingredient from
    then on. Ingredients of unknown stock never run out. Revenue is counted from
    the stop to ``horizon`` days from now; it is null for an item without a price.
    """
    sold = attach_scalars(item_units(order_lines, menu_items), sale_dates(order_lines)).filter((F.col("units") > 0) & (F.col("sale_days") > 0))
    parts = (recipe.groupBy(F.col("recipe_id").alias("sku"), "ing_id")
             .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("per_unit"), F.coalesce(F.max("quantity") > 0, F.lit(False)).alias("needed"))
             .join(stock_units(inventory, ingredients).select("ing_id", "stock_units"), "ing_id", "left")
             .groupBy("sku").agg(F.collect_list(F.struct("ing_id", "per_unit", "needed", F.col("stock_units").cast("string").alias("stock"))).alias("parts")))
    items = (sold.join(menu_items.select("item_id", F.col("item_price").cast("double").alias("price")), "item_id")
             .join(parts, "sku", "left").select("item_id", "units", "sale_days", "price", "parts", F.lit(0).alias("menu")))

    def follow(pdf: pd.DataFrame) -> pd.DataFrame:
        use, stops, stock = {}, {}, {}
        for item in pdf.itertuples(index=False):
            daily = Fraction(int(item.units), int(item.sale_days))
            rows = [] if item.parts is None else item.parts
            use[item.item_id] = {p["ing_id"]: daily * int(p["per_unit"]) for p in rows}
            stops[item.item_id] = {p["ing_id"] for p in rows if p["needed"]}
            stock.update({p["ing_id"]: int(p["stock"]) for p in rows if p["stock"] is not None})
        ends = outages(use, stops, stock)
        out = []
        for item in pdf.itertuples(index=False):
            daily = int(item.units) / int(item.sale_days)
            end, by = ends.get(item.item_id, (None, None))
            lost = 0.0 if end is None or end >= horizon else daily * item.price * float(horizon - end)
            out.append((item.item_id, daily, None if end is None else float(end), by, None if pd.isna(item.price) else lost))
        return pd.DataFrame(out, columns=["item_id", "daily_units", "days_left", "stopped_by", "lost_revenue"])

    return items.groupBy("menu").applyInPandas(follow, OUTAGE)
