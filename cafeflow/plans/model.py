"""Intermediate relations that several analyses share.

* ``distinct_lines``: till lines with each row_id once (exports repeat lines as
  exact copies).
* ``priced_sales``: distinct lines whose item is on the menu, with revenue.
* ``worked_rows``: rota rows with their shift times and employee.
* ``shift_sales``: priced sales matched to the weekly shift slots that contain
  their time of day; joined to the rota by (date, shift_id) this gives the sales
  made while each rota row was on duty.
* ``item_units`` / ``ingredient_usage`` / ``stock_units``: demand and stock of
  ingredients through the recipes.

Plans are written so the big relation (order lines) is reduced before it meets
anything that grows with it: dimension tables are joined map-side (Spark picks a
broadcast hash join from their size), and sales are aggregated per key before
they are joined to the rota.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafeflow.functions.columns import attach_scalars, time_of_day_seconds, time_text_seconds
from cafeflow.sources.tables import UNIQUE

LINE_COLUMNS = ("row_id", "order_id", "created_at", "item_id", "quantity", "cust_name", "in_or_out")


def one_per_key(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Keep one row per ``key`` when rows sharing it are exact copies.

    Written as a grouped ``any_value`` rather than ``dropDuplicates`` so that
    Catalyst prunes the columns no later step uses: only the key and the
    needed columns are shuffled. A column marked ``UNIQUE`` needs no work.
    """
    if df.schema[key].metadata.get(UNIQUE):
        return df
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.any_value(c).alias(c) for c in others]).select(*df.columns)


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Each row_id once. Rows sharing a row_id are exact copies, so any one is kept."""
    return one_per_key(order_lines, "row_id")


# Lines that one task holds to bring those of an order together.
LINES_OF_TASK = 500_000


def dealt_by_order(lines: DataFrame) -> DataFrame:
    """Lines with those of an order in one task; more lines make more tasks, not larger ones."""
    return lines.repartition(1 + lines.count() // LINES_OF_TASK, "order_id")


def lines_by_order(order_lines: DataFrame, columns) -> DataFrame:
    """The given columns of each line once (``row_id`` and ``order_id`` among them), with an order's lines in one task.

    Copies of a line share its order, so one shuffle serves to drop them and to group by order.
    """
    return dealt_by_order(order_lines.select(*columns)).distinct()


def priced_sales(order_lines: DataFrame, menu_items: DataFrame, menu_columns=("item_name", "item_cat", "item_price"),
                 timed: bool = False) -> DataFrame:
    """Distinct lines whose item_id is on the menu (exact match), with ``revenue``.

    The menu join runs first: it is map-side and drops unknown items, so the
    row_id de-duplication shuffles fewer, narrower rows. ``timed`` keeps only
    lines with a sale time; copies of a line share their time, so the filter
    goes below the de-duplication, into the Parquet scan.
    """
    cols = list(dict.fromkeys(["item_id", *menu_columns, "item_price"]))
    menu = menu_items.select(*cols)
    if timed:
        order_lines = order_lines.filter(F.col("created_at").isNotNull())
    return (one_per_key(order_lines.join(menu, "item_id", "inner"), "row_id")
            .withColumn("revenue", F.col("quantity") * F.col("item_price")))


def shift_times(shift: DataFrame) -> DataFrame:
    """Shift table with ``start_sec`` / ``end_sec`` (seconds since midnight)."""
    return (shift.withColumn("start_sec", time_text_seconds("start_time"))
            .withColumn("end_sec", time_text_seconds("end_time")))


def rota_dates(rota: DataFrame) -> DataFrame:
    """Rota with its text date read as DATE (null when not a yyyy-MM-dd date)."""
    return rota.withColumn("date", F.try_to_date(F.col("date"), "yyyy-MM-dd"))


def worked_rows(rota: DataFrame, shift: DataFrame, staff: DataFrame) -> DataFrame:
    """Rota rows joined to their shift and employee; unknown ids drop out.

    ``seconds`` is end minus start, negative for a shift that ends after midnight.
    """
    shifts = shift_times(shift).select("shift_id", "start_time", "end_time", "start_sec", "end_sec", "day_of_week")
    people = staff.select("staff_id", "first_name", "last_name", "sal_per_hour")
    return (rota_dates(rota).join(shifts, "shift_id").join(people, "staff_id")
            .withColumn("seconds", F.col("end_sec") - F.col("start_sec")))


def assignments(rota: DataFrame, shift: DataFrame, staff: DataFrame) -> DataFrame:
    """Each known employee on each known dated shift once: ``date``, ``shift_id``, ``staff_id``, ``start_sec``, ``end_sec``.

    A shift whose end is not after its start ends on the next day, so its
    ``end_sec`` is above 86400.
    """
    overnight = F.when(F.col("end_sec") > F.col("start_sec"), F.col("end_sec")).otherwise(F.col("end_sec") + 86400)
    times = shift_times(shift).select("shift_id", "start_sec", overnight.alias("end_sec"))
    return (rota_dates(rota).select("date", "shift_id", "staff_id").filter(F.col("date").isNotNull()).distinct()
            .join(times, "shift_id").join(staff.select("staff_id"), "staff_id", "left_semi")
            .select("date", "shift_id", "staff_id", "start_sec", "end_sec"))


# In the order of Spark's ``weekday``, which is far cheaper for a sale than its day's name.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def shift_slots(shift: DataFrame) -> DataFrame:
    """One row per shift and hour of day it touches (inclusive bounds).

    Lets a sale meet the shifts that may contain it through an equi-join on
    (weekday, hour) plus a residual range test, instead of a nested-loop join.
    Shifts whose end is not after their start match no sale and get no slot.
    """
    s = shift_times(shift).filter(F.col("end_sec") > F.col("start_sec"))
    return (s.withColumn("hour", F.explode(F.sequence((F.col("start_sec") / 3600).cast("int"),
                                                      (F.col("end_sec") / 3600).cast("int"))))
            .withColumn("weekday", F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_of_week")).cast("int") - 1)
            .select("shift_id", "day_of_week", "weekday", "hour", "start_sec", "end_sec"))


def shift_sales(sales: DataFrame, shift: DataFrame) -> DataFrame:
    """Priced sales paired with each weekly shift whose times contain the sale.

    Output keeps the sale's columns plus ``shift_id`` and ``sale_date``. A sale
    at a handover second belongs to both shifts. Rows with a null time drop out.
    """
    timed = (sales.filter(F.col("created_at").isNotNull())
             .withColumn("sale_date", F.to_date("created_at"))
             .withColumn("tod", time_of_day_seconds("created_at"))
             .withColumn("hour", F.hour("created_at"))
             .withColumn("weekday", F.weekday("created_at")))
    slots = shift_slots(shift)
    return (timed.join(slots, ["weekday", "hour"])
            .filter(F.col("tod").between(F.col("start_sec"), F.col("end_sec")))
            .drop("start_sec", "end_sec", "tod", "hour", "weekday"))


def sale_dates(order_lines: DataFrame) -> DataFrame:
    """One-row relation: number of distinct non-null sale dates."""
    return order_lines.agg(F.count_distinct(F.to_date("created_at")).alias("sale_days"))


def item_units(order_lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Units sold per menu item (item_id, sku, units); the fact table's only shuffle is pre-aggregated."""
    sales = priced_sales(order_lines, menu_items, menu_columns=("sku",))
    return sales.groupBy("item_id", "sku").agg(F.sum("quantity").alias("units"))


def ingredient_usage(order_lines: DataFrame, menu_items: DataFrame, recipe: DataFrame) -> DataFrame:
    """Per ingredient reached by a sale: total_usage and daily_usage.

    total_usage = sum over (sale line, recipe row) of line quantity x recipe
    quantity; since recipes are per item, lines are first summed per item, so
    the recipe join sees one row per item rather than one per line.
    daily_usage divides by the distinct sale dates of all lines.
    """
    units = item_units(order_lines, menu_items)
    per_ing = (units.join(recipe.select(F.col("recipe_id").alias("sku"), "ing_id", F.col("quantity").alias("rq")), "sku")
               .groupBy("ing_id").agg(F.sum(F.col("units") * F.col("rq")).cast("long").alias("total_usage")))
    return (attach_scalars(per_ing, sale_dates(order_lines))
            .withColumn("daily_usage", F.try_divide(F.col("total_usage").cast("double"), F.col("sale_days").cast("double")))
            .drop("sale_days"))


def stock_units(inventory: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Per ingredients row: stock_units = (sum of pack counts, 0 if none) x pack size."""
    packs = inventory.groupBy("ing_id").agg(F.sum("quantity").alias("packs"))
    return (ingredients.join(packs, "ing_id", "left")
            .withColumn("stock_units", (F.coalesce(F.col("packs"), F.lit(0)) * F.col("ing_weight")).cast("long"))
            .drop("packs"))
