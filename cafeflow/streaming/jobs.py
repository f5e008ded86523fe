"""Streaming jobs over landed till lines and export files.

Each ``run_*`` function starts the stream on ``landing`` with its checkpoint
under ``out_dir/checkpoint``, processes what has landed (``availableNow``, or
a processing-time trigger when ``every`` is given and ``wait`` is false), and
returns the maintained result read from ``out_dir``. Running it again on the
same folders resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cafeflow.functions.columns import COUNT_BANDS, TOTAL_MONEY, attach_scalars, band, hour_start, utc_instant
from cafeflow.functions.ranking import prefix_max_before
from cafeflow.jobs import feed as feed_jobs
from cafeflow.plans.model import stock_units
from cafeflow.streaming.sinks import read_batches, write_batch
from cafeflow.streaming.sources import distinct_line_stream, feed_stream, order_line_stream


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Files of one micro-batch.
FILES = 64


def start(stream: DataFrame, out_dir: str, handler, mode: str = "append", every: str | None = None,
           wait: bool = True):
    writer = (stream.writeStream.foreachBatch(handler).outputMode(mode)
              .option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    # State that outgrows memory, such as the row_ids seen, lies in RocksDB. A query takes the setting when it starts.
    spark = stream.sparkSession
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# --- hourly revenue ------------------------------------------------------------------------------

HOURLY_PARTIAL = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("lines", T.LongType()),
    T.StructField("priced_lines", T.LongType()), T.StructField("revenue", TOTAL_MONEY),
])


def hourly_partial(batch: DataFrame, menu_items: DataFrame, hour: str | None = None) -> DataFrame:
    """One batch's lines, priced lines and revenue per calendar hour of sale time, which the column ``hour`` may hold already."""
    menu = menu_items.select("item_id", "item_price", F.lit(True).alias("_priced"))
    return (batch.join(menu, "item_id", "left")
            .groupBy((F.col(hour) if hour else hour_start("created_at")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_priced").isNotNull()).alias("priced_lines"),
                 F.sum(F.col("quantity") * F.col("item_price")).cast(TOTAL_MONEY).alias("revenue")))


def hourly_revenue_view(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = read_batches(spark, os.path.join(out_dir, "partials"), HOURLY_PARTIAL)
    return (parts.groupBy("window_start").agg(F.sum("lines").alias("lines"), F.sum("priced_lines").alias("priced_lines"),
                                             F.sum("revenue").cast(TOTAL_MONEY).alias("revenue"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "lines", "priced_lines", "revenue"))


def run_hourly_revenue(spark: SparkSession, landing: str, menu_items: DataFrame, out_dir: str, **kw) -> DataFrame:
    """Lines and revenue per hour of sale time, kept current as (late) lines land."""
    # Hours repeat from line to line, so they are smaller in the shuffle than times.
    lines = distinct_line_stream(spark, landing, kw.pop("max_files_per_batch", FILES),
                                 hour_start("created_at").alias("hour"), "item_id", "quantity")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(hourly_partial(batch, menu_items, "hour"), os.path.join(out_dir, "partials"), batch_id)

    start(lines, out_dir, handle, **kw)
    return hourly_revenue_view(spark, out_dir)


# --- daypart counts ------------------------------------------------------------------------------

DAYPART_PARTIAL = T.StructType([
    T.StructField("sale_date", T.DateType()), T.StructField("order_period", T.StringType()),
    T.StructField("order_count", T.LongType()),
])


def run_daypart_counts(spark: SparkSession, landing: str, out_dir: str, bands=COUNT_BANDS, **kw) -> DataFrame:
    """Line counts per sale date and daypart band, kept current as lines land."""
    # Dates and bands repeat from line to line, so they are smaller in the shuffle than times.
    lines = distinct_line_stream(spark, landing, kw.pop("max_files_per_batch", FILES), F.to_date("created_at").alias("sale_date"),
                                 band(F.hour("created_at"), bands, "Other").alias("order_period"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("sale_date", "order_period").agg(F.count(F.lit(1)).alias("order_count"))
        write_batch(part, os.path.join(out_dir, "partials"), batch_id)

    start(lines, out_dir, handle, **kw)
    parts = read_batches(spark, os.path.join(out_dir, "partials"), DAYPART_PARTIAL)
    return parts.groupBy("sale_date", "order_period").agg(F.sum("order_count").alias("order_count"))


# --- late lines ----------------------------------------------------------------------------------

LATE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("high_water", T.TimestampNTZType()), T.StructField("lateness_seconds", T.LongType()),
])
HW_SCHEMA = T.StructType([T.StructField("high_water", T.TimestampNTZType())])


def late_in_batch(batch: DataFrame, carried: DataFrame, max_delay_seconds: int) -> DataFrame:
    """Lines more than ``max_delay_seconds`` before the latest time of any earlier row_id.

    ``carried`` is a one-row relation with the high water of earlier batches.
    """
    b = batch.select("row_id", "created_at")
    hw = (attach_scalars(prefix_max_before(b, "row_id", "created_at", "_hw_batch"), carried)
          .withColumn("high_water", F.greatest("_hw_batch", "high_water_prev")))
    # Wall-clock difference, independent of the session time zone.
    gap = F.unix_timestamp(utc_instant("high_water")) - F.unix_timestamp(utc_instant("created_at"))
    return (hw.filter(F.col("created_at").isNotNull() & (gap > max_delay_seconds))
            .select("row_id", "created_at", "high_water", gap.cast("long").alias("lateness_seconds"))
            .dropDuplicates(["row_id"]))


def run_late_lines(spark: SparkSession, landing: str, out_dir: str, max_delay_seconds: int = 3600, **kw) -> DataFrame:
    """Flag lines that land more than ``max_delay_seconds`` behind lines already received.

    The stream arrives in row_id order; the high-water time of each batch is
    stored beside its output, so a restart carries it over.
    """
    lines = order_line_stream(spark, landing, kw.pop("max_files_per_batch", FILES))
    hw_root, late_root = os.path.join(out_dir, "high_water"), os.path.join(out_dir, "late")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Two narrow columns are cheaper to read again than to keep.
        batch = batch.select("row_id", "created_at").filter(F.col("created_at").isNotNull())
        if batch.isEmpty():
            return
        carried = read_batches(spark, hw_root, HW_SCHEMA, before=batch_id).agg(F.max("high_water").alias("high_water_prev"))
        write_batch(late_in_batch(batch, carried, max_delay_seconds), late_root, batch_id)
        write_batch(batch.agg(F.max("created_at").alias("high_water")), hw_root, batch_id)

    start(lines, out_dir, handle, **kw)
    return read_batches(spark, late_root, LATE_SCHEMA).drop("batch").dropDuplicates(["row_id"])


# --- customer visits -----------------------------------------------------------------------------

SLICE_SCHEMA = T.StructType([
    T.StructField("cust_name", T.StringType()), T.StructField("slice", T.LongType()), T.StructField("order_id", T.StringType()),
    T.StructField("first", T.TimestampNTZType()), T.StructField("last", T.TimestampNTZType()), T.StructField("lines", T.LongType()),
    T.StructField("block", T.LongType()), T.StructField("seen", T.LongType()),
])


def visit_slices(lines: DataFrame, gap_seconds: int) -> DataFrame:
    """Lines per name, order and time slice of ``gap_seconds``; lines of one slice always share a visit.

    Copies of a line share all three. So that they count once without a record
    of every line seen, each row covers a ``block`` of 64 row_ids and has a bit
    in ``seen`` for each of them that came.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("row_id").bitwiseAND(63).cast("int"))
    return (lines.filter(F.col("cust_name").isNotNull() & F.col("created_at").isNotNull())
            .groupBy("cust_name", F.floor(F.unix_timestamp("created_at") / gap_seconds).alias("slice"), "order_id",
                     F.shiftright("row_id", 6).alias("block"))
            .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.coalesce(F.bit_or(bit), F.lit(0)).alias("seen"))
            .select("cust_name", "slice", "order_id", "first", "last", F.bit_count("seen").cast("long").alias("lines"), "block", "seen"))


def visits(slices: DataFrame, gap_seconds: int, orders: bool = True) -> DataFrame:
    """Visits per name: slices whose lines are at most ``gap_seconds`` after those before.

    The window of a name holds a few rows for each slice of time, however many
    lines the name has. An order that goes on from an earlier slice is counted
    again only if that slice belongs to an earlier visit. Without ``orders``
    they are not counted, which saves following each order through its slices.
    """
    span = F.min("first").alias("first"), F.max("last").alias("last")
    key = ["cust_name", "slice", "order_id"] if orders else ["cust_name", "slice"]
    # Batches may add to one slice, and repeat its lines.
    rows = (slices.repartition("cust_name", key[-1]).groupBy(*key, "block").agg(*span, F.bit_or("seen").alias("seen"))
            .groupBy(*key).agg(*span, F.sum(F.bit_count("seen")).alias("lines")))
    if orders:
        earlier = F.lag("slice").over(Window.partitionBy("cust_name", "order_id").orderBy("slice"))
        rows = (rows.withColumn("_earlier", F.when(F.col("order_id").isNotNull(), earlier)).groupBy("cust_name", "slice", "_earlier")
                .agg(*span, F.sum("lines").alias("lines"), F.count("order_id").alias("orders")))
    by_time = Window.partitionBy("cust_name").orderBy("first")
    gap = F.unix_timestamp("first") - F.unix_timestamp(F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1)))
    starts = F.when(F.coalesce(gap > gap_seconds, F.lit(True)), F.col("slice"))
    new = F.when(F.coalesce(F.col("_earlier") < F.col("visit"), F.lit(True)), F.col("orders")).otherwise(0) if orders else None
    return (rows.withColumn("_starts", starts)
            .withColumn("visit", F.max("_starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("cust_name", "visit").agg(F.min("first").alias("visit_start"), F.max("last").alias("visit_end"),
                                               F.sum("lines").alias("lines"), *([F.sum(new).alias("orders")] if orders else []))
            .drop("visit"))


def run_customer_visits(spark: SparkSession, landing: str, out_dir: str, gap_minutes: int = 30, orders: bool = True, **kw) -> DataFrame:
    """Per customer name, visits: runs of lines at most ``gap_minutes`` apart, whenever the lines land.

    Each batch adds its slices; visits are put together from them when read, so
    a late line extends or joins visits of any age.
    """
    gap_seconds = gap_minutes * 60
    lines = order_line_stream(spark, landing, kw.pop("max_files_per_batch", FILES))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(visit_slices(batch, gap_seconds), os.path.join(out_dir, "slices"), batch_id)

    start(lines, out_dir, handle, **kw)
    return visits(read_batches(spark, os.path.join(out_dir, "slices"), SLICE_SCHEMA), gap_seconds, orders)


def visit_summary(found: DataFrame) -> DataFrame:
    """Per name: number of visits, mean lines in one, and mean hours from the end of one to the start of the next.

    The gaps of a name add up to its starts but the first less its ends but
    the last, so no window is needed.
    """
    start, end = F.unix_timestamp("visit_start"), F.unix_timestamp("visit_end")
    away = F.sum(start - end) - F.min(start) + F.max(end)
    return found.groupBy("cust_name").agg(
        F.count(F.lit(1)).alias("visits"), (F.sum("lines") / F.count(F.lit(1))).alias("mean_lines"),
        F.try_divide(away / 3600.0, F.nullif(F.count(F.lit(1)) - 1, F.lit(0)).cast("double")).alias("mean_gap_hours"))


def run_visit_summary(spark: SparkSession, landing: str, out_dir: str, **kw) -> DataFrame:
    """How often each customer comes, how much they buy and how long they stay away, from the visits stream."""
    return visit_summary(run_customer_visits(spark, landing, out_dir, orders=False, **kw))


# --- stock depletion -----------------------------------------------------------------------------

USAGE_PARTIAL = T.StructType([
    T.StructField("ing_id", T.StringType()), T.StructField("sale_date", T.DateType()), T.StructField("usage", T.LongType()),
])
DATES_PARTIAL = T.StructType([T.StructField("sale_date", T.DateType())])
ALERT_SCHEMA = T.StructType([T.StructField("ing_id", T.StringType()), T.StructField("depleted_on", T.DateType())])


def usage_partial(batch: DataFrame, menu_items: DataFrame, recipe: DataFrame) -> DataFrame:
    """Ingredient use per (ingredient, sale date) of one batch, through the recipes."""
    per_item = (batch.join(menu_items.select("item_id", "sku"), "item_id")
                .groupBy("sku", F.to_date("created_at").alias("sale_date")).agg(F.sum("quantity").alias("q")))
    return (per_item.join(recipe.select(F.col("recipe_id").alias("sku"), "ing_id", F.col("quantity").alias("rq")), "sku")
            .groupBy("ing_id", "sale_date").agg(F.sum(F.col("q") * F.col("rq")).cast("long").alias("usage")))


def depletion(usage: DataFrame, dates: DataFrame, ingredients: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per ingredients row: stock, total use and the first sale date by which use reached stock."""
    daily = usage.groupBy("ing_id", "sale_date").agg(F.sum("usage").alias("u"))
    running = daily.withColumn("cum", F.sum(F.coalesce("u", F.lit(0))).over(
        Window.partitionBy("ing_id").orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)))
    stock = stock_units(inventory, ingredients).select("ing_id", "stock_units")
    first_day = dates.agg(F.min("sale_date").alias("_first"))
    reached = (running.join(stock, "ing_id").filter(F.col("cum") >= F.col("stock_units"))
               .groupBy("ing_id").agg(F.min("sale_date").alias("_reached")))
    totals = daily.groupBy("ing_id").agg(F.sum("u").alias("total_usage"))
    return (attach_scalars(stock.join(totals, "ing_id", "left").join(reached, "ing_id", "left"), first_day)
            .select("ing_id", "stock_units", F.coalesce("total_usage", F.lit(0)).cast("long").alias("total_usage"),
                    F.when(F.col("stock_units") <= 0, F.col("_first")).otherwise(F.col("_reached")).alias("depleted_on")))


def run_stock_depletion(spark: SparkSession, landing: str, menu_items: DataFrame, recipe: DataFrame,
                        ingredients: DataFrame, inventory: DataFrame, out_dir: str, **kw) -> DataFrame:
    """Cumulative ingredient use from streamed sales against stock; alerts land in ``out_dir/alerts``."""
    lines = distinct_line_stream(spark, landing, kw.pop("max_files_per_batch", FILES))
    usage_root, dates_root, alert_root = (os.path.join(out_dir, p) for p in ("usage", "dates", "alerts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("item_id", "quantity", "created_at").persist()
        try:
            if batch.isEmpty():
                return
            write_batch(usage_partial(batch, menu_items, recipe), usage_root, batch_id)
            write_batch(batch.select(F.to_date("created_at").alias("sale_date")).distinct(), dates_root, batch_id)
        finally:
            batch.unpersist()
        now = depletion(read_batches(spark, usage_root, USAGE_PARTIAL, before=batch_id + 1),
                        read_batches(spark, dates_root, DATES_PARTIAL, before=batch_id + 1), ingredients, inventory)
        earlier = read_batches(spark, alert_root, ALERT_SCHEMA, before=batch_id).select("ing_id")
        fresh = now.filter(F.col("depleted_on").isNotNull()).join(earlier, "ing_id", "left_anti")
        write_batch(fresh.select("ing_id", "depleted_on"), alert_root, batch_id)

    start(lines, out_dir, handle, **kw)
    return depletion(read_batches(spark, usage_root, USAGE_PARTIAL), read_batches(spark, dates_root, DATES_PARTIAL),
                     ingredients, inventory)


# --- export feed ---------------------------------------------------------------------------------

def run_order_feed(spark: SparkSession, landing: str, out_dir: str, **kw) -> DataFrame:
    """Load landed export lines into the order line store (one row per row_id, latest export wins).

    A replayed batch adds its lines again, which changes nothing. Invalid lines
    go to ``out_dir/quarantine``.
    """
    store = os.path.join(out_dir, "store")
    raw = feed_stream(spark, landing, kw.pop("max_files_per_batch", FILES))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = feed_jobs.parse_feed(batch).persist()
        try:
            if parsed.isEmpty():
                return
            write_batch(feed_jobs.quarantined_lines(parsed), os.path.join(out_dir, "quarantine"), batch_id)
            feed_jobs.add_lines(feed_jobs.valid_lines(parsed), store)
        finally:
            parsed.unpersist()

    start(raw, out_dir, handle, **kw)
    return feed_jobs.read_store(spark, store)
