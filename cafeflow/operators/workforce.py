"""Workforce reports over the rota: hours, overtime, staffing of dated shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafeflow.functions.ranking import global_rank
from cafeflow.plans.model import rota_dates, shift_times, worked_rows

SUGGESTION = "Consider Shift reallocation"


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def weekly_hours(rota: DataFrame, shift: DataFrame, staff: DataFrame) -> DataFrame:
    """Hours worked per employee and Monday-based week."""
    w = worked_rows(rota, shift, staff)
    return (w.groupBy("staff_id", "first_name", "last_name", F.trunc("date", "week").alias("week_start"))
            .agg((F.sum("seconds") / 3600.0).alias("total_worked_hours")))


def overtime_staff(rota: DataFrame, shift: DataFrame, staff: DataFrame, limit_hours: float = 25) -> DataFrame:
    """Employee-weeks strictly above ``limit_hours``."""
    return weekly_hours(rota, shift, staff).filter(F.col("total_worked_hours") > limit_hours)


def rank_staff_by_hours(rota: DataFrame, shift: DataFrame, staff: DataFrame) -> DataFrame:
    """Dense rank of every employee-week by hours, most first, across all weeks."""
    weeks = weekly_hours(rota, shift, staff)
    ranked = global_rank(weeks, "total_worked_hours", "rank_top_working_employees", dense=True, descending=True,
                         nulls_first=True)
    return ranked.select("staff_id", "first_name", "last_name", "total_worked_hours", "rank_top_working_employees")


def shift_rebalance_pairs(rota: DataFrame, shift: DataFrame, staff: DataFrame, target_hours: float = 25,
                          period_start=None, period_end=None) -> DataFrame:
    """Every (overworked, underworked) pair of employees by hours in a period.

    The result is every pair by definition, so its size is the product of the
    two groups; narrow it with the period bounds.
    """
    w = worked_rows(rota, shift, staff)
    if period_start is not None:
        w = w.filter(F.col("date") >= F.lit(_as_date(period_start)))
    if period_end is not None:
        w = w.filter(F.col("date") <= F.lit(_as_date(period_end)))
    hours = w.groupBy("staff_id", "first_name").agg((F.sum("seconds") / 3600.0).alias("hours"))
    over = hours.filter(F.col("hours") > target_hours).select(
        F.col("staff_id").alias("overworked_id"), F.col("first_name").alias("overworked_firstname"))
    under = hours.filter(F.col("hours") < target_hours).select(
        F.col("staff_id").alias("underworked_id"), F.col("first_name").alias("underworked_firstname"))
    return over.crossJoin(under).withColumn("suggestion", F.lit(SUGGESTION))


def _dated_shift_staffing(w: DataFrame) -> DataFrame:
    full = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    names = F.array_sort(F.collect_list(full))
    return (w.groupBy("shift_id", "date", "start_time", "end_time")
            .agg(names.alias("_names"), F.count(F.lit(1)).alias("employees_count"))
            .withColumn("employees", F.when(F.size("_names") > 0, F.array_join("_names", " | ")))
            .select("shift_id", "date", "start_time", "end_time", "employees", "employees_count"))


def shared_shifts(rota: DataFrame, shift: DataFrame, staff: DataFrame, min_staff: int = 2) -> DataFrame:
    """Dated shifts with at least ``min_staff`` assignments, listing who."""
    return _dated_shift_staffing(worked_rows(rota, shift, staff)).filter(F.col("employees_count") >= min_staff)


def understaffed_shifts(rota: DataFrame, shift: DataFrame, staff: DataFrame, max_staff: int = 1) -> DataFrame:
    """Dated shifts with at most ``max_staff`` assignments (only shifts someone is on)."""
    # Count first, so that names are only gathered where few people are on duty.
    w, keys = worked_rows(rota, shift, staff), ["shift_id", "date"]
    small = w.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") <= max_staff)
    return _dated_shift_staffing(w.join(small, keys, "left_semi"))


def shifts_worked_since(rota: DataFrame, since="2024-01-01") -> DataFrame:
    """Rota rows per staff id dated on or after ``since``."""
    return (rota_dates(rota).filter(F.col("date") >= F.lit(_as_date(since)))
            .groupBy("staff_id").agg(F.count(F.lit(1)).alias("total_shift_worked")))


def shifts_worked(rota: DataFrame) -> DataFrame:
    """Rota rows per staff id over the whole rota."""
    return rota.groupBy("staff_id").agg(F.count(F.lit(1)).alias("total_shift_worked"))


def overlapping_shifts(rota: DataFrame, shift: DataFrame) -> DataFrame:
    """Pairs of one employee's shifts on one date whose times intersect (touching ends do not).

    The self-join is an equi-join on (staff_id, date); each key holds only the
    handful of shifts one person has on one day.
    """
    s = shift_times(shift).select(
        "shift_id", "start_sec",
        F.when(F.col("end_sec") > F.col("start_sec"), F.col("end_sec")).otherwise(F.col("end_sec") + 86400).alias("end_sec"))
    rows = rota_dates(rota).select("staff_id", "date", "shift_id").distinct().join(s, "shift_id")
    a = rows.select("staff_id", "date", F.col("shift_id").alias("first_shift_id"),
                    F.col("start_sec").alias("a_start"), F.col("end_sec").alias("a_end"))
    b = rows.select("staff_id", "date", F.col("shift_id").alias("second_shift_id"),
                    F.col("start_sec").alias("b_start"), F.col("end_sec").alias("b_end"))
    pairs = a.join(b, ["staff_id", "date"]).filter(
        (F.col("first_shift_id") < F.col("second_shift_id"))
        & (F.col("a_start") < F.col("b_end")) & (F.col("b_start") < F.col("a_end")))
    return pairs.select(
        "staff_id", "date", "first_shift_id", "second_shift_id",
        F.floor((F.least("a_end", "b_end") - F.greatest("a_start", "b_start")) / 60).cast("long").alias("overlap_minutes"))


def shift_coverage_gaps(rota: DataFrame, shift: DataFrame, staff: DataFrame, max_staff: int = 1) -> DataFrame:
    """Scheduled dated shifts with at most ``max_staff`` people, empty ones included.

    The calendar spans the rota's first to last date; each date meets the weekly
    shifts of its weekday.
    """
    r = rota_dates(rota)
    span = r.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("date")).withColumn("day_of_week", F.date_format("date", "EEEE"))
    slots = calendar.join(shift.select("shift_id", "day_of_week", "start_time", "end_time"), "day_of_week")
    staffed = (r.join(staff.select("staff_id"), "staff_id", "left_semi")
               .groupBy("shift_id", "date").agg(F.count(F.lit(1)).alias("employees_count")))
    return (slots.join(staffed, ["shift_id", "date"], "left")
            .withColumn("employees_count", F.coalesce("employees_count", F.lit(0)).cast("long"))
            .filter(F.col("employees_count") <= max_staff)
            .select("shift_id", "date", "day_of_week", "start_time", "end_time", "employees_count"))


def labour_cost_by_week(rota: DataFrame, shift: DataFrame, staff: DataFrame) -> DataFrame:
    """Hours and wage cost per employee and Monday-based week."""
    w = worked_rows(rota, shift, staff)
    return (w.groupBy("staff_id", F.trunc("date", "week").alias("week_start"), "sal_per_hour")
            .agg((F.sum("seconds") / 3600.0).alias("total_worked_hours"))
            .withColumn("labour_cost", F.col("total_worked_hours") * F.col("sal_per_hour").cast("double"))
            .select("staff_id", "week_start", "total_worked_hours", "sal_per_hour", "labour_cost"))
