"""Delivery plans: when to order how many packs, so that ordering and holding stock together cost least."""

from __future__ import annotations

from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafeflow.functions.columns import attach_scalars
from cafeflow.plans.model import priced_sales, stock_units

SCHEDULE = "ing_id string, status string, deliveries array<struct<delivery_date: date, packs: bigint>>, total_cost double"


def cheapest_deliveries(needs: list[int], stock: int, pack: int, order_cost: float, unit_cost: float) -> tuple[float, list[tuple[int, int]]]:
    """Lowest cost and its deliveries (day, packs) that cover every day's need.

    ``unit_cost`` is paid for each unit left at the end of each day. A delivery
    brings the fewest packs that last until the next one, so a plan is the
    choice of its delivery days: the best plan for the days from each possible
    delivery on is found once, from the last day back.
    """
    used = list(accumulate(needs))
    sums = [0, *accumulate(used)]
    packs = [max(0, -(-(u - stock) // pack)) for u in used]  # needed up to and including each day

    def holding(first: int, end: int, bought: int) -> float:
        return unit_cost * ((end - first) * (stock + pack * bought) - (sums[end] - sums[first]))

    days = len(needs)
    best: list[tuple[float, int]] = [(0.0, days)] * (days + 1)
    for day in range(days - 1, -1, -1):
        best[day] = min((order_cost + holding(day, end, packs[end - 1]) + best[end][0], end) for end in range(day + 1, days + 1))
    lasts = next((day for day, n in enumerate(packs) if n), days)  # the first delivery comes no later
    cost, day = min((holding(0, first, 0) + best[first][0], first) for first in ([days] if lasts == days else range(lasts + 1)))
    plan, bought = [], 0
    while day < days:
        end = best[day][1]
        if packs[end - 1] > bought:
            plan.append((day, packs[end - 1] - bought))
        bought, day = packs[end - 1], end
    return cost, plan


def weekday_needs(order_lines: DataFrame, menu_items: DataFrame, recipe: DataFrame) -> DataFrame:
    """Units of each ingredient used on an average date of each weekday (0 Monday to 6), rounded up."""
    dated = order_lines.filter(F.col("created_at").isNotNull())
    dates = dated.select(F.to_date("created_at").alias("d")).distinct().groupBy(F.weekday("d").alias("weekday")).agg(F.count(F.lit(1)).alias("dates"))
    units = (priced_sales(order_lines, menu_items, menu_columns=("sku",), timed=True)
             .groupBy("sku", F.weekday("created_at").alias("weekday")).agg(F.sum("quantity").alias("units")))
    used = (units.join(recipe.select(F.col("recipe_id").alias("sku"), "ing_id", F.col("quantity").alias("each")), "sku")
            .groupBy("ing_id", "weekday").agg(F.sum(F.col("units") * F.col("each")).cast("long").alias("used")))
    need = F.greatest(F.lit(0).cast("long"), F.call_function("div", F.col("used") + F.col("dates") - 1, F.col("dates")))
    return used.join(dates, "weekday").select("ing_id", "weekday", F.coalesce(need, F.lit(0).cast("long")).alias("need"))


def ingredient_order_schedule(order_lines: DataFrame, menu_items: DataFrame, recipe: DataFrame, ingredients: DataFrame, inventory: DataFrame,
                              horizon: int = 30, order_cost: float = 10, holding_rate: float = 0.01) -> DataFrame:
    """Cheapest deliveries of every ingredient for the ``horizon`` days after the last sale.

    Each day needs what the ingredient's sales used on an average date of that
    weekday. Deliveries are whole packs and arrive before the day's use.
    ``total_cost`` is ``order_cost`` for each delivery plus ``holding_rate`` of the value
    of what is left every evening. ``status`` is ``unknown`` without a positive
    pack size and price, ``unused`` without any need, ``enough`` if the stock
    lasts, else ``order``.
    """
    needs = weekday_needs(order_lines, menu_items, recipe).groupBy("ing_id").agg(F.map_from_entries(F.collect_list(F.struct("weekday", "need"))).alias("needs"))
    last = order_lines.agg(F.to_date(F.max("created_at")).alias("last"))
    rows = attach_scalars(stock_units(inventory, ingredients).join(needs, "ing_id", "left"), last)
    dates = F.coalesce(F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda i: F.date_add("last", i)), F.array())
    daily = F.transform("dates", lambda d: F.coalesce(F.try_element_at("needs", F.weekday(d)), F.lit(0).cast("long")))
    planned = (rows.withColumn("dates", F.when(F.col("last").isNotNull(), dates).otherwise(F.array().cast("array<date>"))).withColumn("daily", daily)
               .select("ing_id", "ing_weight", F.col("ing_price").cast("double").alias("price"), "stock_units", "dates", "daily"))

    def plan(batches):
        for batch in batches:
            out = []
            for r in batch.itertuples():
                if not (r.ing_weight > 0 and r.price > 0):  # null comes as NaN
                    out.append((r.ing_id, "unknown", [], None))
                    continue
                needs = [int(n) for n in r.daily]
                cost, deliveries = cheapest_deliveries(needs, max(0, int(r.stock_units)), int(r.ing_weight), order_cost, holding_rate * r.price / r.ing_weight)
                status = "order" if deliveries else "enough" if any(needs) else "unused"
                out.append((r.ing_id, status, [{"delivery_date": r.dates[day], "packs": packs} for day, packs in deliveries], cost))
            yield pd.DataFrame(out, columns=["ing_id", "status", "deliveries", "total_cost"])

    return planned.mapInPandas(plan, SCHEDULE)
