"""Stored daily sales per menu item, refreshed from new till exports.

The folder holds the order line store (``lines``) and one small table of daily
sales for each refresh (``sales/<number>-<id>``). A refresh recomputes only the
dates whose lines changed since the last complete table and copies the others.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafeflow.functions.columns import TOTAL_MONEY, stripped
from cafeflow.jobs import feed as order_feed
from cafeflow.sources.tables import finished

# What daily sales need of a line.
LINE_COLUMNS = ("row_id", "order_id", "created_at", "item_id", "quantity")
SALES_SCHEMA = ("sale_date date, item_id string, lines bigint, repaired_lines bigint, orders bigint, units bigint, "
                "revenue decimal(38,2)")


def daily_item_sales(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Lines, orders, units and revenue per calendar date and menu item.

    An item id that is not on the menu is repaired if exactly one menu item
    equals it without regard to case and surrounding white space. Lines that
    stay unknown, or have no time, count under null.
    """
    menu = menu_items.select(F.col("item_id").alias("menu_id"), "item_price")
    loose = (menu.groupBy(F.lower(stripped("menu_id")).alias("loose_id"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("menu_id").alias("near_id"), F.min("item_price").alias("near_price"))
             .filter("n = 1").drop("n"))
    matched = (lines.join(menu, lines.item_id == menu.menu_id, "left")
               .withColumn("loose_id", F.when(F.col("menu_id").isNull(), F.lower(stripped(lines.item_id))))
               .join(loose, "loose_id", "left"))
    return (matched.groupBy(F.to_date("created_at").alias("sale_date"), F.coalesce("menu_id", "near_id").alias("item_id"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count("near_id").alias("repaired_lines"), F.count_distinct("order_id").alias("orders"),
                 F.sum("quantity").alias("units"),
                 F.sum(F.col("quantity") * F.coalesce("item_price", "near_price")).cast(TOTAL_MONEY).alias("revenue")))


def changed_dates(spark: SparkSession, store: str, new: list[str]) -> DataFrame:
    """Calendar dates (null included) that a line of the ``new`` loads has or had in an earlier one."""
    touched = order_feed.stored_lines(spark, store, new).select("row_id").distinct()
    return (order_feed.stored_lines(spark, store).join(touched, "row_id", "left_semi")
            .select(F.to_date("created_at").alias("_date"), F.lit(True).alias("_changed")).distinct())


def lines_of_dates(spark: SparkSession, store: str, dates: DataFrame) -> DataFrame:
    """Order lines of the given dates as merged so far.

    A line of the initial load never replaces another, so of other dates only
    the export lines matter.
    """
    def dated(lines: DataFrame) -> DataFrame:
        return lines.join(dates, F.to_date("created_at").eqNullSafe(F.col("_date")), "left")

    possible = dated(order_feed.stored_lines(spark, store)).filter("_changed or src_file is not null").drop("_date", "_changed")
    return dated(order_feed.latest_lines(possible, LINE_COLUMNS)).filter("_changed").drop("_date", "_changed")


def refresh_item_sales(order_lines: DataFrame, feed: DataFrame, menu_items: DataFrame, folder: str) -> DataFrame:
    """Merge new export files into the store in ``folder`` and refresh its daily item sales.

    Returns the table as stored. Running again, file by file, or after a stop
    gives the same table as one run over everything. Dates that do not change
    keep the prices they were computed with. Each refresh is a small table of
    its own, with the loads it covers written last.
    """
    spark, store = feed.sparkSession, os.path.join(folder, "lines")
    order_feed.merge_order_feed(order_lines, feed, store)
    now, last = order_feed.loads(spark, store), finished(spark, os.path.join(folder, "sales", "*", "covers"))
    covered = {r.load for r in spark.read.parquet(last[-1]).collect()} if last else set()  # one row for each load
    table = os.path.join(os.path.dirname(last[-1]), "table") if last else None
    new = [load for load in now if load not in covered]
    if new or not last:
        if last:
            dates = changed_dates(spark, store, new)
            kept = spark.read.schema(SALES_SCHEMA).parquet(table)
            sales = (kept.join(dates, kept.sale_date.eqNullSafe(dates["_date"]), "left_anti")
                     .unionByName(daily_item_sales(lines_of_dates(spark, store, dates), menu_items)))
        else:
            sales = daily_item_sales(order_feed.read_store(spark, store, LINE_COLUMNS), menu_items)
        place = os.path.join(folder, "sales", f"{len(last) + 1:08d}-{uuid.uuid4().hex}")
        table = os.path.join(place, "table")
        # A few rows for each date and menu item, however many lines there are.
        sales.repartitionByRange("sale_date").write.parquet(table)
        spark.createDataFrame([(load,) for load in now], "load string").coalesce(1).write.parquet(os.path.join(place, "covers"))
    return spark.read.schema(SALES_SCHEMA).parquet(table)
