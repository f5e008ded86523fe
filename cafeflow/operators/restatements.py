"""How later till exports changed the revenue of days that were already reported.

A line keeps the values of its greatest export file, so a resend moves revenue
from one version of a line to the next. Only lines that exports touch are
followed through time; the others count once, in the totals before the first
export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cafeflow.functions.columns import TOTAL_MONEY
from cafeflow.jobs.feed import parse_feed, valid_lines
from cafeflow.plans.model import one_per_key

EXPORT_DATE = r"(?:^|[^0-9])([0-9]{8})(?:[^0-9]|$)"


def _valued(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Add ``sale_date`` and ``revenue`` (0 off the menu or without quantity or price)."""
    revenue = F.coalesce((F.col("quantity") * F.col("item_price")).cast(TOTAL_MONEY), F.lit(0).cast(TOTAL_MONEY))
    return (lines.join(menu_items.select("item_id", "item_price"), "item_id", "left")
            .withColumn("sale_date", F.to_date("created_at")).withColumn("revenue", revenue))


def _line_changes(order_lines: DataFrame, feed: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Lines gained (1) or lost (-1) per export date; the stored table has no export date."""
    stored = one_per_key(_valued(order_lines, menu_items).select("row_id", "sale_date", "revenue"))
    exported = (_valued(valid_lines(parse_feed(feed)), menu_items)
                .withColumn("export_date", F.try_to_date(F.regexp_extract("file_name", EXPORT_DATE, 1), "yyyyMMdd"))
                .filter(F.col("export_date").isNotNull()))
    # One version per line and export date first, so that a line resent all day is one row in its window.
    of_day = exported.groupBy("row_id", "export_date").agg(
        F.max(F.struct("file_name", "line_no", "sale_date", "revenue")).alias("version"))
    by_date = Window.partitionBy("row_id").orderBy("export_date")
    history = (of_day.withColumn("now", F.max("version").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("was", F.lag("now").over(by_date)))
    first = history.filter(F.col("was").isNull())
    replaced = stored.join(first.select("row_id", "export_date"), "row_id")

    def change(df: DataFrame, lines: int, source: str = "") -> DataFrame:
        value = F.col(f"{source}revenue")
        return df.select("export_date", F.col(f"{source}sale_date").alias("sale_date"), F.lit(lines).alias("lines"),
                         (value if lines > 0 else -value).alias("revenue"))

    return (change(stored.withColumn("export_date", F.lit(None).cast("date")), 1)
            .unionAll(change(replaced, -1))
            .unionAll(change(history, 1, "now."))
            .unionAll(change(history.filter(F.col("was").isNotNull()), -1, "was.")))


def revenue_restatements(order_lines: DataFrame, feed: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Sale dates whose number of lines or revenue each day's till exports changed, before and after.

    An export file counts from the date in its name. Lines without a sale time
    belong to no sale date; files without a date in their name are left out.
    """
    totals = (_line_changes(order_lines, feed, menu_items).filter(F.col("sale_date").isNotNull())
              .groupBy("export_date", "sale_date")
              .agg(F.sum("lines").alias("lines"), F.sum("revenue").cast(TOTAL_MONEY).alias("revenue")))
    # A sale date has at most one row per export date here.
    so_far = Window.partitionBy("sale_date").orderBy(F.col("export_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return (totals.withColumn("lines_after", F.sum("lines").over(so_far))
            .withColumn("revenue_after", F.sum("revenue").over(so_far).cast(TOTAL_MONEY))
            .filter(F.col("export_date").isNotNull() & ((F.col("lines") != 0) | (F.col("revenue") != 0)))
            .select("export_date", "sale_date", (F.col("lines_after") - F.col("lines")).alias("lines_before"), "lines_after",
                    (F.col("revenue_after") - F.col("revenue")).cast(TOTAL_MONEY).alias("revenue_before"), "revenue_after"))
