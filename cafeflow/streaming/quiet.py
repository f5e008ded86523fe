"""Alerts for rostered shifts that go an hour without a sale, kept current from the till lines.

Sales are kept as slices of time shorter than the quiet time that matters, each
with its first and last sale, so a slice can hide no alert. Slices also end
where a shift starts or ends. Late lines only widen slices, and the stretches
between them follow.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cafeflow.functions.columns import attach_scalars, time_of_day_seconds
from cafeflow.plans.model import rota_dates, shift_times
from cafeflow.streaming.jobs import FILES, start
from cafeflow.streaming.sinks import read_batches, write_batch
from cafeflow.streaming.sources import order_line_stream

DAY = 86400
SLICES = T.StructType([T.StructField("sale_date", T.DateType()), T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
STRETCHES = T.StructType([T.StructField("shift_id", T.StringType()), T.StructField("shift_date", T.DateType()),
                          T.StructField("quiet_from", T.TimestampNTZType()), T.StructField("quiet_to", T.TimestampNTZType())])


def _second(date: str, second: str) -> Column:
    """A wall-clock time as seconds since 1970."""
    return F.unix_date(date).cast("long") * DAY + F.col(second)


def _moment(second: str) -> Column:
    day = F.date_from_unix_date(F.floor(F.col(second) / DAY).cast("int"))
    return F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd")) + F.make_dt_interval(secs=F.pmod(second, F.lit(DAY)))


def sale_slices(lines: DataFrame, shift: DataFrame, quiet_seconds: int) -> DataFrame:
    """First and last sale of each slice of time, in seconds since 1970."""
    cuts = shift_times(shift).select(F.explode(F.array("start_sec", "end_sec")).alias("cut")).agg(F.collect_set("cut").alias("cuts"))
    timed = lines.filter(F.col("created_at").isNotNull()).select(F.to_date("created_at").alias("sale_date"), time_of_day_seconds("created_at").alias("second"))
    part = F.size(F.filter("cuts", lambda c: c <= F.col("second")))
    return (attach_scalars(timed, cuts).groupBy("sale_date", F.floor(F.col("second") / quiet_seconds).alias("slice"), part.alias("part"))
            .agg(F.min(_second("sale_date", "second")).alias("first"), F.max(_second("sale_date", "second")).alias("last"))
            .select("sale_date", "first", "last"))


def quiet_stretches(slices: DataFrame, rota: DataFrame, shift: DataFrame, quiet_seconds: int, dates: list | None = None) -> DataFrame:
    """Stretches of rostered shifts without a sale, up to the latest sale; only of shifts on ``dates`` if given."""
    end = F.col("end_sec") + F.when(F.col("end_sec") > F.col("start_sec"), 0).otherwise(DAY)
    rostered = rota_dates(rota).select("shift_id", F.col("date").alias("shift_date")).filter("shift_date is not null").distinct()
    if dates is not None:
        rostered = rostered.filter(F.col("shift_date").isin(dates))
    latest = slices.agg(F.max("last").alias("latest"))
    shifts = (attach_scalars(rostered.join(shift_times(shift).select("shift_id", "start_sec", end.alias("end_sec")), "shift_id"), latest).filter("latest is not null")
              .select("shift_id", "shift_date", _second("shift_date", "start_sec").alias("begin"), F.least(_second("shift_date", "end_sec"), "latest").alias("end"))
              .filter("begin < end"))
    on_days = shifts.withColumn("sale_date", F.explode(F.array("shift_date", F.date_add("shift_date", 1))))
    sales = on_days.join(slices, "sale_date").filter("first >= begin and first < end").select("shift_id", "shift_date", "first", "last")
    points = shifts.select("shift_id", "shift_date", F.col("begin").alias("first"), F.col("begin").alias("last")).union(
        shifts.select("shift_id", "shift_date", "end", "end")).union(sales)
    # A shift has a few slices, however many sales it made; batches may repeat a slice.
    before = Window.partitionBy("shift_id", "shift_date").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    return (points.withColumn("quiet_from", F.max("last").over(before)).filter(F.col("first") - F.col("quiet_from") >= quiet_seconds)
            .select("shift_id", "shift_date", _moment("quiet_from").alias("quiet_from"), _moment("first").alias("quiet_to")))


def run_quiet_shifts(spark: SparkSession, landing: str, rota: DataFrame, shift: DataFrame, out_dir: str, quiet_minutes: int = 60,
                     max_files_per_batch: int = FILES, **kw) -> DataFrame:
    """Stretches of at least ``quiet_minutes`` of a rostered shift without a sale, kept current as (late) lines land.

    ``out_dir/alerts`` gets each batch's changes: stretches that are ``raised``,
    which may still go on, and earlier ones that are ``withdrawn`` because a late
    line or a longer stretch replaces them. Returns the stretches that hold now.
    """
    seconds, slices_root = quiet_minutes * 60, os.path.join(out_dir, "slices")

    def known(before: int | None = None) -> DataFrame:
        return read_batches(spark, slices_root, SLICES, before=before)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(sale_slices(batch, shift, seconds), slices_root, batch_id)
        earlier, now = known(batch_id), known(batch_id + 1)
        # Shifts can change on the dates of the batch, on the day before, and wherever time has moved on.
        touched, reached = now.filter(F.col("batch") == batch_id).select("sale_date").distinct(), earlier.agg(F.max("sale_date")).first()[0]
        moved = touched.agg(F.max("sale_date").alias("high")).filter(F.col("high") >= F.lit(reached).cast("date")).select(F.explode(F.sequence(F.lit(reached).cast("date"), "high")))
        days = touched.union(moved).select(F.explode(F.array("sale_date", F.date_sub("sale_date", 1))).alias("day")).distinct()
        dates = [r.day for r in days.collect()] if reached else None  # calendar days
        stretches = [quiet_stretches(s, rota, shift, seconds, dates).withColumn("change", F.lit(c)) for s, c in ((earlier, -1), (now, 1))]
        names = [f.name for f in STRETCHES]
        changes = stretches[0].union(stretches[1]).groupBy(*names).agg(F.sum("change").alias("change")).filter("change <> 0")
        write_batch(changes.select(*names, F.when(F.col("change") > 0, "raised").otherwise("withdrawn").alias("change")), os.path.join(out_dir, "alerts"), batch_id)

    start(order_line_stream(spark, landing, max_files_per_batch), out_dir, handle, **kw)
    return quiet_stretches(known(), rota, shift, seconds)
