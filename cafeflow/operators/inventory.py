"""Stock, ingredient demand and reordering.

Ingredient demand is derived through recipes: units sold per item (one
aggregate over the order lines) times the recipe quantity. Everything after
that first aggregate works on tables the size of the menu and the ingredient
list, which do not grow with sales.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cafeflow.functions.columns import ceil_long, safe_ratio
from cafeflow.plans.model import ingredient_usage, priced_sales, stock_units


def low_stock(ingredients: DataFrame, inventory: DataFrame, below: int = 5) -> DataFrame:
    """Ingredients whose summed stock records (packs) are strictly below ``below``."""
    packs = inventory.groupBy("ing_id").agg(F.sum("quantity").alias("quantity_left"))
    return (ingredients.join(packs, "ing_id")
            .filter(F.col("quantity_left") < below)
            .select("ing_id", "ing_name", "ing_weight", F.col("ing_meas").alias("measurement"), "quantity_left"))


def daily_ingredient_usage(order_lines, menu_items, recipe, ingredients) -> DataFrame:
    """Total and average daily use of each ingredient reached by a sale."""
    usage = ingredient_usage(order_lines, menu_items, recipe)
    return (usage.join(ingredients.select("ing_id", "ing_name", "ing_meas"), "ing_id", "left")
            .select("ing_id", "ing_name", "ing_meas", "total_usage", "daily_usage"))


def _stock_and_usage(order_lines, menu_items, recipe, ingredients, inventory) -> DataFrame:
    usage = ingredient_usage(order_lines, menu_items, recipe).select("ing_id", "daily_usage")
    return stock_units(inventory, ingredients).join(usage, "ing_id", "left")


def days_until_stockout(order_lines, menu_items, recipe, ingredients, inventory) -> DataFrame:
    """Days each ingredient's stock lasts at its average daily usage, rounded up."""
    su = _stock_and_usage(order_lines, menu_items, recipe, ingredients, inventory)
    return su.select("ing_id", "ing_name", "stock_units", "daily_usage",
                     ceil_long(safe_ratio(F.col("stock_units"), F.col("daily_usage"))).alias("days_left"))


def stock_projection(order_lines, menu_items, recipe, ingredients, inventory, horizon: int = 30) -> DataFrame:
    """Projected stock per ingredient and day, from day 0 until it runs out or ``horizon``."""
    su = (_stock_and_usage(order_lines, menu_items, recipe, ingredients, inventory)
          .filter(F.col("stock_units").isNotNull() & (F.col("daily_usage") > 0)))
    last = (F.when(F.col("stock_units") <= 0, F.lit(0))
            .otherwise(F.least(F.lit(horizon).cast("long"), ceil_long(F.col("stock_units") / F.col("daily_usage")))))
    return (su.withColumn("day", F.explode(F.sequence(F.lit(0), last.cast("int"))))
            .select("ing_id", "day",
                    F.greatest(F.lit(0.0), F.col("stock_units") - F.col("day") * F.col("daily_usage")).alias("stock_left")))


def reorder_plan(order_lines, menu_items, recipe, ingredients, inventory, lead_days: int = 7,
                 safety_days: int = 3) -> DataFrame:
    """Reorder point = daily usage x (lead + safety); flag stock below it and give whole packs to reach it."""
    su = (_stock_and_usage(order_lines, menu_items, recipe, ingredients, inventory)
          .filter(F.col("daily_usage") > 0)
          .withColumn("reorder_point", F.col("daily_usage") * float(lead_days + safety_days))
          .withColumn("reorder", F.col("stock_units") < F.col("reorder_point")))
    packs = (F.when(F.col("reorder"), ceil_long(F.try_divide(F.col("reorder_point") - F.col("stock_units"),
                                                             F.col("ing_weight").cast("double"))))
             .when(~F.col("reorder"), F.lit(0).cast("long")))
    return su.select("ing_id", "ing_name", "daily_usage", "stock_units", "reorder_point", "reorder",
                     packs.alias("packs_to_order"))


SIMULATION_SCHEMA = T.StructType([
    T.StructField("ing_id", T.StringType()), T.StructField("day", T.IntegerType()),
    T.StructField("start_stock", T.DoubleType()), T.StructField("end_stock", T.DoubleType()),
    T.StructField("packs_ordered", T.LongType()), T.StructField("packs_arriving", T.LongType()),
])


def simulate_stock(ing_id: str, usage: float, stock: float, weight: float, horizon: int, lead_days: int,
                   safety_days: int) -> list[tuple]:
    """Day-by-day stock of one ingredient with reorders arriving ``lead_days`` after they are placed.

    Nothing is ordered where a pack holds nothing.
    """
    point = usage * (lead_days + safety_days)
    arriving: dict[int, int] = {}
    rows = []
    end = stock
    for day in range(1, horizon + 1):
        incoming = arriving.pop(day, 0)
        start = end + weight * incoming
        end = max(0.0, start - usage)
        ordered = 0
        if weight > 0 and end < point and not any(d > day for d in arriving):
            ordered = int(math.ceil((point + usage * lead_days - end) / weight))
            arriving[day + lead_days] = arriving.get(day + lead_days, 0) + ordered
        rows.append((ing_id, day, float(start), float(end), ordered, incoming))
    return rows


def reorder_simulation(order_lines, menu_items, recipe, ingredients, inventory, horizon: int = 30,
                       lead_days: int = 7, safety_days: int = 3) -> DataFrame:
    """Simulate stock, usage and reorders per ingredient over ``horizon`` days.

    The day loop carries state from one day to the next, so it runs per
    ingredient inside ``mapInPandas``; each ingredient is one input row.
    """
    su = (_stock_and_usage(order_lines, menu_items, recipe, ingredients, inventory)
          .filter((F.col("daily_usage") > 0) & F.col("ing_weight").isNotNull())
          .select("ing_id", F.col("daily_usage").alias("u"), F.col("stock_units").cast("double").alias("s0"),
                  F.col("ing_weight").cast("double").alias("w")))

    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                out.extend(simulate_stock(r.ing_id, r.u, r.s0, r.w, horizon, lead_days, safety_days))
            yield pd.DataFrame(out, columns=[f.name for f in SIMULATION_SCHEMA.fields])

    return su.mapInPandas(run, SIMULATION_SCHEMA)


def item_ingredient_cost(menu_items, recipe, ingredients) -> DataFrame:
    """Ingredient cost of one unit of each menu item with a recipe."""
    rows = (recipe.select(F.col("recipe_id").alias("sku"), "ing_id", F.col("quantity").alias("rq"))
            .join(menu_items.select("item_id", "sku", "item_name", "item_price"), "sku")
            .join(ingredients.select("ing_id", "ing_price", "ing_weight"), "ing_id", "left")
            .withColumn("cost", F.try_divide(F.col("rq") * F.col("ing_price").cast("double"), F.col("ing_weight").cast("double"))))
    return (rows.groupBy("item_id", "sku", "item_name", "item_price")
            .agg(F.count(F.lit(1)).alias("recipe_rows"), F.sum("cost").alias("_sum"), F.count("cost").alias("_known"))
            .withColumn("unit_cost", F.when(F.col("_known") == F.col("recipe_rows"), F.col("_sum")))
            .drop("_sum", "_known"))


def item_margin(order_lines, menu_items, recipe, ingredients) -> DataFrame:
    """Units, revenue, ingredient cost and gross margin per sold item."""
    sales = priced_sales(order_lines, menu_items)
    per_item = sales.groupBy("item_id", "item_name").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").cast("double").alias("revenue"))
    cost = item_ingredient_cost(menu_items, recipe, ingredients).select("item_id", "unit_cost")
    return (per_item.join(cost, "item_id", "left")
            .withColumn("cost", F.col("units") * F.col("unit_cost"))
            .withColumn("margin", F.col("revenue") - F.col("cost"))
            .withColumn("margin_pct", safe_ratio(F.col("margin"), F.col("revenue")))
            .select("item_id", "item_name", "units", "revenue", "cost", "margin", "margin_pct"))
