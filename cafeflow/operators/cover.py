"""Cover for understaffed shifts: who should fill the places that the rota leaves open.

A week has few open places, since every chain has one weekly shift plan, but any
number of employees. With n places open, each needs only its n cheapest free
employees to be looked at: whoever costs more can be swapped for one of them
that no other place has taken. So Spark picks those, and each week becomes one
small assignment problem that is solved exactly.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cafeflow.functions.columns import attach_scalars
from cafeflow.plans.model import assignments, rota_dates, shift_times

DAY = 86400


def cheapest_assignment(costs: list[dict[str, int]]) -> list[str | None]:
    """A taker for as many places as possible at the lowest total cost; ``costs`` has each place's takers.

    Hungarian method: places are added one by one along the cheapest chain of
    swaps. Leaving a place open costs more than any full plan.
    """
    n = len(costs)
    people = sorted({p for c in costs for p in c})
    never = (n + 1) * (1 + max((v for c in costs for v in c.values()), default=0))
    # Column 0 is the start of a chain; the last n columns stand for "nobody".
    table = [[c.get(p, n * never) for p in people] + [never] * n for c in costs]
    width = len(people) + n + 1
    row_price, column_price, taken = [0] * (n + 1), [0] * width, [0] * width
    for place in range(1, n + 1):
        taken[0], at = place, 0
        least, before, done = [float("inf")] * width, [0] * width, [False] * width
        while taken[at]:
            done[at], row = True, taken[at]
            step, nearest = float("inf"), 0
            for j in range(1, width):
                if not done[j]:
                    cost = table[row - 1][j - 1] - row_price[row] - column_price[j]
                    if cost < least[j]:
                        least[j], before[j] = cost, at
                    if least[j] < step:
                        step, nearest = least[j], j
            for j in range(width):
                if done[j]:
                    row_price[taken[j]] += step
                    column_price[j] -= step
                else:
                    least[j] -= step
            at = nearest
        while at:
            taken[at], at = taken[before[at]], before[at]
    found: list[str | None] = [None] * n
    for j, place in enumerate(taken[1:len(people) + 1]):
        if place:
            found[place - 1] = people[j]
    return found


def _open_places(rota: DataFrame, shift: DataFrame, held: DataFrame, min_staff: int) -> DataFrame:
    """Open places of every scheduled dated shift: ``first`` to ``min_staff``, with the shift's times."""
    span = rota_dates(rota).agg(F.min("date").alias("low"), F.max("date").alias("high")).filter("low is not null")
    calendar = span.select(F.explode(F.sequence("low", "high")).alias("date")).withColumn("day_of_week", F.date_format("date", "EEEE"))
    end = F.col("end_sec") + F.when(F.col("end_sec") > F.col("start_sec"), 0).otherwise(DAY)
    slots = calendar.join(shift_times(shift).select("shift_id", "day_of_week", "start_sec", end.alias("end_sec")), "day_of_week")
    staffed = held.groupBy("date", "shift_id").agg(F.count(F.lit(1)).alias("staffed"))
    return (slots.join(staffed, ["date", "shift_id"], "left").withColumn("first", F.coalesce("staffed", F.lit(0)).cast("int") + 1)
            .filter(F.col("first") <= min_staff)
            .select(F.trunc("date", "week").alias("week"), "date", "shift_id", "first", "start_sec", "end_sec"))


def _begin(date: str = "date"):
    """Seconds to a date, so that shifts on different dates can be compared."""
    return F.unix_date(date).cast("long") * DAY


def open_shift_cover(rota: DataFrame, shift: DataFrame, staff: DataFrame, min_staff: int = 2, limit_hours: float = 25) -> DataFrame:
    """Every open place of an understaffed shift, with the employee who takes it and the wage cost.

    A dated shift with fewer than ``min_staff`` people has open places. An
    employee can take one place a week, if they have a pay rate, are rostered in
    that week, are free at that time and stay within ``limit_hours``. Each week
    fills as many places as possible at the lowest total cost; places that
    nobody can take have no ``staff_id`` and ``wage_cost``.
    """
    held = assignments(rota, shift, staff)
    places = _open_places(rota, shift, held, min_staff)
    # An assignment also keeps its employee from shifts of a neighbouring week that reach into it.
    near = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: F.trunc(F.date_add("date", d), "week")))
    own = F.when(F.col("week") == F.trunc("date", "week"), F.col("end_sec") - F.col("start_sec"))
    busy = (held.withColumn("week", F.explode(near)).groupBy("week", "staff_id")
            .agg(F.collect_list(F.struct((_begin() + F.col("start_sec")).alias("begin"), (_begin() + F.col("end_sec")).alias("end"))).alias("held"),
                 F.sum(own).alias("seconds")).filter("seconds is not null"))
    paid = staff.filter(F.col("sal_per_hour").isNotNull()).select("staff_id", (F.col("sal_per_hour") * 100).cast("long").alias("cents"))
    length = F.col("end_sec") - F.col("start_sec")
    meets = F.exists("held", lambda h: (h["begin"] < _begin() + F.col("end_sec")) & (h["end"] > _begin() + F.col("start_sec")))
    able = (busy.join(paid, "staff_id").join(places, "week")
            .filter((F.col("seconds") + length <= limit_hours * 3600) & ~meets).select("date", "shift_id", "staff_id", "cents"))
    most = places.groupBy("week").agg(F.sum(min_staff + 1 - F.col("first")).alias("open")).agg(F.max("open")).first()[0] or 0
    cheapest = Window.partitionBy("date", "shift_id").orderBy("cents", "staff_id")
    able = able.withColumn("rank", F.row_number().over(cheapest)).filter(F.col("rank") <= int(most))
    choice = able.groupBy("date", "shift_id").agg(F.collect_list("staff_id").alias("people"), F.collect_list("cents").alias("cents"))

    def plan(week: pd.DataFrame) -> pd.DataFrame:
        rows, costs = [], []
        for r in week.itertuples():
            able = {p: int(c) * int(r.end_sec - r.start_sec) for p, c in zip(r.people, r.cents)} if r.people is not None else {}
            for place in range(r.first, min_staff + 1):
                rows.append((r.date, r.shift_id, place))
                costs.append(able)
        takers = cheapest_assignment(costs)
        return pd.DataFrame([(*row, taker, None if taker is None else cost[taker] / 360000) for row, taker, cost in zip(rows, takers, costs)],
                            columns=["date", "shift_id", "place", "staff_id", "wage_cost"])

    return (places.join(choice, ["date", "shift_id"], "left").groupBy("week")
            .applyInPandas(plan, "date date, shift_id string, place int, staff_id string, wage_cost double"))


def peak_staff_on_duty(rota: DataFrame, shift: DataFrame, staff: DataFrame) -> DataFrame:
    """Per date: the most employees on duty at one moment, when that is first so, and for how many minutes.

    The times at which shifts start and end cut every day into the same few
    slots, so employees are counted once per slot and no task sweeps a date.
    """
    held = assignments(rota, shift, staff)
    times = shift_times(shift)
    cuts = times.select(F.explode(F.array("start_sec", "end_sec", F.lit(0), F.lit(DAY))).alias("cut")).agg(F.sort_array(F.collect_set("cut")).alias("cuts"))
    # What lies after midnight belongs to the next date.
    days = held.select("staff_id", F.explode(F.array(
        F.struct(F.col("date").alias("duty_date"), F.col("start_sec").alias("begin"), F.least("end_sec", F.lit(DAY)).alias("end")),
        F.struct(F.date_add("date", 1).alias("duty_date"), F.lit(0).alias("begin"), (F.col("end_sec") - DAY).alias("end")))).alias("part")).select("staff_id", "part.*").filter("end > begin")
    slots = (attach_scalars(days, cuts).select("duty_date", "staff_id", F.explode(F.filter("cuts", lambda c: (c >= F.col("begin")) & (c < F.col("end")))).alias("begin"), "cuts")
             .withColumn("length", F.array_min(F.filter("cuts", lambda c: c > F.col("begin"))) - F.col("begin")))
    counts = slots.groupBy("duty_date", "begin", "length").agg(F.count_distinct("staff_id").alias("n"))
    # Slots of a date are no more than the shift plan has times.
    peaks = counts.groupBy("duty_date").agg(F.max("n").alias("peak_staff"), F.collect_list(F.struct("n", "begin", "length")).alias("slots"))
    full = F.filter("slots", lambda s: s["n"] == F.col("peak_staff"))
    moment = F.to_timestamp_ntz(F.date_format("duty_date", "yyyy-MM-dd")) + F.make_dt_interval(secs=F.array_min(F.transform(full, lambda s: s["begin"])))
    return peaks.select("duty_date", "peak_staff", moment.alias("peak_from"),
                        (F.aggregate(F.transform(full, lambda s: s["length"]), F.lit(0), lambda a, b: a + b) / 60.0).cast("double").alias("peak_minutes"))
