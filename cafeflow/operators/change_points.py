"""Weeks in which a menu item's sales moved to a new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafeflow.functions.columns import attach_scalars
from cafeflow.plans.model import priced_sales


def best_stretches(series: np.ndarray, min_weeks: int) -> list[tuple[int, int]]:
    """Cut a series where its level changes: (first, end) of each stretch of at least ``min_weeks`` values.

    Minimises squared differences from the stretches' means plus a penalty for
    each stretch that grows with the noise from week to week. Of equally good
    cuts, the fewest stretches win.
    """
    n = len(series)
    if n < 2 * min_weeks:
        return [(0, n)]
    penalty = 3 * math.log(n) * (np.diff(series) ** 2).mean() / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (series, series ** 2))
    best: list[tuple[float, int, int]] = [(0.0, 0, 0)]  # cost, stretches and last cut of the first weeks
    for end in range(1, n + 1):
        starts = [s for s in range(0, end - min_weeks + 1) if best[s][0] < math.inf]
        options = [(best[s][0] + squares[end] - squares[s] - (sums[end] - sums[s]) ** 2 / (end - s) + penalty, best[s][1] + 1, s) for s in starts]
        low = min(options, default=(math.inf, 0, 0))
        # Sums of floating numbers may differ in the last digits where costs are equal.
        best.append(min((o for o in options if o[0] <= low[0] + 1e-9 * max(1.0, squares[-1])), key=lambda o: o[1:], default=low))
    cuts, end = [], n
    while end:
        cuts.append((best[end][2], end))
        end = best[end][2]
    return cuts[::-1]


def sales_change_points(order_lines: DataFrame, menu_items: DataFrame, min_weeks: int = 4) -> DataFrame:
    """Stretches of weeks in which each menu item sold at one level: ``item_id``, ``first_week``, ``last_week``, ``mean_units``.

    Weeks run from Monday; only those wholly inside the time span of the order
    lines count, and weeks without sales count as 0.
    """
    span = order_lines.agg(F.to_date(F.min("created_at")).alias("low"), F.to_date(F.max("created_at")).alias("high"))
    first, last = F.trunc(F.date_add("low", 6), "week"), F.date_sub(F.trunc(F.date_add("high", 1), "week"), 7)
    weeks = span.select(F.when(first <= last, F.sequence(first, last, F.expr("interval 7 days"))).alias("weeks"))
    weekly = (priced_sales(order_lines, menu_items, menu_columns=(), timed=True)
              .groupBy("item_id", F.trunc("created_at", "week").alias("week")).agg(F.sum("quantity").cast("double").alias("units")))
    series = weekly.groupBy("item_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("units"))  # one entry a week
    items = attach_scalars(menu_items.select("item_id").join(series, "item_id", "left"), weeks).filter("weeks is not null")
    rows = items.select("item_id", "weeks", F.transform("weeks", lambda w: F.coalesce(F.try_element_at("units", w), F.lit(0.0))).alias("units"))

    def cut(batches):
        for batch in batches:
            yield pd.DataFrame([(r.item_id, r.weeks[a], r.weeks[b - 1], float(np.mean(r.units[a:b])))
                                for r in batch.itertuples() for a, b in best_stretches(np.asarray(r.units, float), min_weeks)],
                               columns=["item_id", "first_week", "last_week", "mean_units"])

    return rows.mapInPandas(cut, "item_id string, first_week date, last_week date, mean_units double")
