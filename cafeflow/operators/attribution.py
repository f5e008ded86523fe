"""Revenue attributed to shifts and to the staff on duty.

A sale belongs to a rota row when it falls on the rota date and its time of
day lies within the shift's start and end, inclusive. Sales are first matched
to the weekly shift slots (a small table) and summed per (shift, date), so the
rota - which grows with the business - only ever meets pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafeflow.functions.columns import TOTAL_MONEY, attach_scalars, money_total, safe_ratio, time_text_seconds
from cafeflow.functions.ranking import global_rank
from cafeflow.plans.model import priced_sales, rota_dates, shift_sales, worked_rows


def _shift_pairs(order_lines, menu_items, shift) -> DataFrame:
    return shift_sales(priced_sales(order_lines, menu_items, timed=True), shift)


def _known_rota(rota: DataFrame, shift: DataFrame) -> DataFrame:
    """Rota rows whose shift exists, with the date typed (as ``sale_date``)."""
    return (rota_dates(rota).join(shift.select("shift_id"), "shift_id", "left_semi")
            .withColumnRenamed("date", "sale_date"))


def dated_shift_sales(order_lines, menu_items, shift) -> DataFrame:
    """Per (shift_id, sale_date): priced lines lying in it and their revenue."""
    return (_shift_pairs(order_lines, menu_items, shift).groupBy("shift_id", "sale_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")))


def top_shift_staff(order_lines, menu_items, rota, shift) -> DataFrame:
    """Everyone rostered on the dated shift(s) with the highest headcount-weighted revenue.

    Each sale counts once per rota row on duty, so a shift's total is its sales
    revenue times its rota rows. Ties for the maximum are all kept.
    """
    sales = dated_shift_sales(order_lines, menu_items, shift)
    rota_rows = _known_rota(rota, shift)
    heads = rota_rows.groupBy("shift_id", "sale_date").agg(F.count(F.lit(1)).alias("heads"))
    totals = (sales.join(heads, ["shift_id", "sale_date"])
              .select("shift_id", "sale_date", (F.col("revenue") * F.col("heads")).cast(TOTAL_MONEY).alias("total_shift_revenue")))
    best = totals.agg(F.max("total_shift_revenue").alias("_best"))
    winners = attach_scalars(totals, best).filter(F.col("total_shift_revenue") == F.col("_best")).drop("_best")
    return (winners.join(rota_rows.select("shift_id", "sale_date", "staff_id"), ["shift_id", "sale_date"])
            .select("shift_id", "staff_id", F.col("sale_date").alias("shift_date"), "total_shift_revenue"))


def staff_sales(order_lines, menu_items, rota, shift) -> DataFrame:
    """Per rota staff id: orders, units, revenue and mean line price of sales made on duty.

    Units, revenue and prices add up over (sale, rota row) pairs, so they are
    summed per dated shift and multiplied by the person's rota rows on it.
    A person's orders are those in any of their dated shifts. Orders are counted
    by the set of dated shifts they lie in, mostly a single one, and only these
    sets meet the people, so neither lines nor orders ever meet the rota.
    """
    pairs = _shift_pairs(order_lines, menu_items, shift)
    # Sums combine to a few rows before they move, so only the orders' keys are moved for all sales.
    per_shift = pairs.groupBy("shift_id", "sale_date").agg(
        F.sum("quantity").alias("q"), F.sum("revenue").alias("rev"),
        F.sum("item_price").alias("psum"), F.count("item_price").alias("pcnt"))
    dated = F.struct("shift_id", "sale_date")
    sets = (pairs.select("shift_id", "sale_date", "order_id").distinct().groupBy("order_id").agg(F.array_sort(F.collect_set(dated)).alias("_set"))
            .groupBy("_set").agg(F.count(F.lit(1)).alias("orders")))
    rows = _known_rota(rota, shift).select("shift_id", "sale_date", "staff_id")
    staff_shifts = rows.groupBy("staff_id", "shift_id", "sale_date").agg(F.count(F.lit(1)).alias("times"))
    sums = (staff_shifts.join(per_shift, ["shift_id", "sale_date"])
            .groupBy("staff_id").agg(
                F.sum(F.col("q") * F.col("times")).alias("total_quantity"),
                money_total(F.col("rev") * F.col("times")).alias("total_revenue"),
                F.sum(F.col("psum") * F.col("times")).alias("_psum"), F.sum(F.col("pcnt") * F.col("times")).alias("_pcnt")))
    counted = (sets.select("_set", "orders", F.explode("_set").alias("_in")).select("_set", "orders", "_in.*")
               .join(staff_shifts, ["shift_id", "sale_date"]).select("staff_id", "_set", "orders").distinct()
               .groupBy("staff_id").agg(F.sum("orders").alias("total_orders")))
    return (sums.join(counted.withColumnRenamed("staff_id", "_id"), F.col("staff_id").eqNullSafe(F.col("_id")))
                 .select("staff_id", "total_orders",
                         "total_quantity", "total_revenue",
                         F.try_divide(F.col("_psum").cast("double"), F.col("_pcnt").cast("double")).alias("avg_item_price")))


def rank_staff_by_revenue(order_lines, menu_items, rota, shift) -> DataFrame:
    """``staff_sales`` ranked by revenue, highest first; staff without revenue share the first rank."""
    per_staff = staff_sales(order_lines, menu_items, rota, shift)
    return global_rank(per_staff, "total_revenue", "revenue_rank", dense=False, descending=True, nulls_first=True)


def shift_revenue(order_lines, menu_items, rota, shift) -> DataFrame:
    """Revenue of each rostered dated shift, counted once whatever the headcount."""
    heads = _known_rota(rota, shift).groupBy("shift_id", "sale_date").agg(F.count(F.lit(1)).alias("staff_rows"))
    sales = dated_shift_sales(order_lines, menu_items, shift)
    return (heads.join(sales, ["shift_id", "sale_date"], "left")
            .select("shift_id", F.col("sale_date").alias("shift_date"), "staff_rows",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("revenue", F.lit(0)).cast(TOTAL_MONEY).alias("total_revenue")))


def shift_labour_cost_ratio(order_lines, menu_items, rota, shift, staff) -> DataFrame:
    """Wage cost against revenue for each rostered dated shift."""
    heads = _known_rota(rota, shift).select("shift_id", "sale_date").distinct()
    cost = (worked_rows(rota, shift, staff)
            .groupBy("shift_id", F.col("date").alias("sale_date"))
            # Summed exactly (seconds x hourly rate as decimal), converted to hours once at the end.
            .agg((F.sum(F.col("seconds") * F.col("sal_per_hour")).cast("double") / 3600.0).alias("labour_cost")))
    sales = dated_shift_sales(order_lines, menu_items, shift)
    return (heads.join(cost, ["shift_id", "sale_date"], "left").join(sales, ["shift_id", "sale_date"], "left")
            .select("shift_id", F.col("sale_date").alias("shift_date"), "labour_cost",
                    F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))
            .withColumn("cost_ratio", safe_ratio(F.col("labour_cost"), F.col("revenue"))))


def sales_per_staff_hour(order_lines, menu_items, rota, shift) -> DataFrame:
    """Per date and hour with sales: lines, revenue, people rostered for the whole hour, revenue per person."""
    sales = priced_sales(order_lines, menu_items, timed=True)
    hourly = (sales.groupBy(F.to_date("created_at").alias("sale_date"), F.hour("created_at").alias("hour"))
              .agg(F.count(F.lit(1)).alias("lines"), money_total("revenue").alias("revenue")))
    s = shift.select("shift_id", time_text_seconds("start_time").alias("a"), time_text_seconds("end_time").alias("b"))
    # Hours h with start <= h:00 and end >= (h+1):00; an overnight shift covers none.
    covered = (_known_rota(rota, shift).join(s, "shift_id")
               .withColumn("_lo", F.ceil(F.col("a") / 3600).cast("int"))
               .withColumn("_hi", (F.floor(F.col("b") / 3600) - 1).cast("int"))
               .filter(F.col("_lo") <= F.col("_hi"))
               .withColumn("hour", F.explode(F.sequence("_lo", "_hi")))
               .groupBy("sale_date", "hour").agg(F.count(F.lit(1)).alias("staff_on_duty")))
    return (hourly.join(covered, ["sale_date", "hour"], "left")
            .withColumn("staff_on_duty", F.coalesce("staff_on_duty", F.lit(0)).cast("long"))
            .withColumn("revenue_per_staff", safe_ratio(F.col("revenue"), F.col("staff_on_duty"))))


def shift_revenue_per_head(order_lines, menu_items, rota, shift) -> DataFrame:
    """Revenue of each rostered dated shift divided by its rota rows: what each person on it earned the café.

    Unlike ``top_shift_staff`` this does not multiply revenue by headcount.
    """
    r = shift_revenue(order_lines, menu_items, rota, shift)
    return r.withColumn("revenue_per_head", safe_ratio(F.col("total_revenue"), F.col("staff_rows")))


def staff_revenue_share(order_lines, menu_items, rota, shift) -> DataFrame:
    """Per rota staff id: revenue credited by splitting each dated shift's revenue equally among its rota rows.

    The shares of one dated shift add up to its revenue, so the credited total
    over all staff equals the revenue of rostered shifts (a sale at a handover
    second belongs to both shifts, as everywhere else).
    """
    sales = dated_shift_sales(order_lines, menu_items, shift)
    rota_rows = _known_rota(rota, shift).select("shift_id", "sale_date", "staff_id")
    heads = rota_rows.groupBy("shift_id", "sale_date").agg(F.count(F.lit(1)).alias("heads"))
    credit = (sales.join(heads, ["shift_id", "sale_date"])
              .select("shift_id", "sale_date", (F.col("revenue").cast("double") / F.col("heads")).alias("share")))
    # Shares are added in ascending order (a person's shifts are few), so the
    # floating-point total does not depend on how rows reached the task.
    ordered_sum = F.aggregate(F.array_sort(F.collect_list("share")), F.lit(0.0), lambda acc, x: acc + x)
    return (rota_rows.join(credit, ["shift_id", "sale_date"])
            .groupBy("staff_id").agg(F.count(F.lit(1)).alias("shifts_with_sales"), ordered_sum.alias("revenue_share")))
