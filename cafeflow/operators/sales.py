"""Sales reports: best sellers, hours, categories, dayparts, monthly and weekly series."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cafeflow.functions.columns import (COUNT_BANDS, ITEM_BANDS, TOTAL_MONEY, band, exact_average, money_total, round_half_up,
                                        safe_ratio, stripped, week_start)
from cafeflow.plans.model import distinct_lines, one_per_key, priced_sales


def _item_totals(order_lines: DataFrame, menu_items: DataFrame, keys=("item_id", "item_name")) -> DataFrame:
    sales = priced_sales(order_lines, menu_items)
    return sales.groupBy(*keys).agg(F.sum("quantity").alias("quantity_sold"),
                                    money_total("revenue").alias("revenue_contribution"))


def best_sellers(order_lines: DataFrame, menu_items: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` items by units sold (ties by item_id), with the revenue each brought in."""
    totals = _item_totals(order_lines, menu_items)
    return (totals.orderBy(F.col("quantity_sold").desc_nulls_last(), F.col("item_id").asc()).limit(n)
            .select("item_name", "item_id", "quantity_sold", "revenue_contribution"))


def revenue_share(order_lines: DataFrame, menu_items: DataFrame, n: int = 5) -> DataFrame:
    """Best sellers with each item's share of all revenue (share taken before the limit)."""
    totals = _item_totals(order_lines, menu_items)
    # One row per menu item, so a whole-relation window over it is bounded by the menu.
    grand = F.sum("revenue_contribution").over(Window.partitionBy())
    return (totals.withColumn("revenue_share", safe_ratio(F.col("revenue_contribution"), grand))
            .orderBy(F.col("quantity_sold").desc_nulls_last(), F.col("item_id").asc()).limit(n)
            .select("item_name", "item_id", "quantity_sold", "revenue_contribution", "revenue_share"))


def busiest_hours(order_lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Revenue per hour of day over all dates (the hour is null for lines without a time)."""
    sales = priced_sales(order_lines, menu_items)
    return (sales.groupBy(F.hour("created_at").alias("busiest_hours"))
            .agg(money_total("revenue").alias("total_sales")))


def top_category(order_lines: DataFrame, menu_items: DataFrame, n: int = 1) -> DataFrame:
    """Category with most units, split into take-away ('out') and eat-in ('in') units."""
    sales = priced_sales(order_lines, menu_items)
    per_cat = sales.groupBy(F.col("item_cat").alias("profitable_category")).agg(
        F.sum(F.when(F.col("in_or_out") == "out", F.col("quantity")).otherwise(0)).alias("quantity_sold_out"),
        F.sum(F.when(F.col("in_or_out") == "in", F.col("quantity")).otherwise(0)).alias("quantity_sold_in"),
        F.sum("quantity").alias("total_quantity_sold"),
        money_total("revenue").alias("revenue_per_category"))
    return per_cat.orderBy(F.col("total_quantity_sold").desc_nulls_last(),
                           F.col("profitable_category").asc_nulls_last()).limit(n)


def daypart_counts(order_lines: DataFrame, bands=COUNT_BANDS) -> DataFrame:
    """Lines per daypart band plus a Total row, long form, in band order.

    The total is summed from the (at most a few) band counts, so the lines are
    read once, and it is a global aggregate: even empty input gives Total 0.
    """
    labels = [b[0] for b in bands] + ["Other", "Total"]
    lines = distinct_lines(order_lines).select(band(F.hour("created_at"), bands, "Other").alias("order_period"))
    per_band = lines.groupBy("order_period").agg(F.count(F.lit(1)).alias("order_count"))
    total = per_band.agg(F.lit("Total").alias("order_period"),
                         F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("order_count"))
    return (per_band.unionByName(total)
            .orderBy(F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("order_period"))))


def daypart_counts_wide(order_lines: DataFrame, bands=COUNT_BANDS) -> DataFrame:
    """The daypart counts as one row; lines without a time count nowhere."""
    hour = F.hour("created_at")
    named = None
    for _, lo, hi in bands:
        cond = hour.between(lo, hi)
        named = cond if named is None else (named | cond)
    cols = [F.count_if(hour.between(lo, hi)).alias(label.lower()) for label, lo, hi in bands]
    cols.append(F.count_if(hour.isNotNull() & ~named).alias("other"))
    cols.append(F.count(hour).alias("total"))
    return distinct_lines(order_lines).agg(*cols)


def monthly_kpis(order_lines: DataFrame, menu_items: DataFrame, view_name: str | None = "monthly_kpis") -> DataFrame:
    """Per month number (years merged): revenue, units, and revenue per distinct order.

    Registered as a temporary view named ``view_name`` and read back from it.
    """
    sales = priced_sales(order_lines, menu_items, timed=True)
    per_order = (sales.groupBy(F.month("created_at").alias("month"), "order_id")
                 .agg(F.sum("revenue").alias("rev"), F.sum("quantity").alias("units")))
    kpis = (per_order.groupBy("month").agg(money_total("rev").alias("revenue_per_month"),
                                          F.sum("units").alias("orders_per_month"),
                                          F.count(F.lit(1)).alias("_orders"))
            .withColumn("avg_order_value",
                        exact_average(F.col("revenue_per_month"), F.col("_orders")))
            .drop("_orders"))
    if not view_name:
        return kpis
    kpis.createOrReplaceTempView(view_name)
    return order_lines.sparkSession.table(view_name)


def monthly_kpis_by_year(order_lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Revenue, units, orders and average order value per year and month."""
    sales = priced_sales(order_lines, menu_items, timed=True)
    per_order = (sales.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"), "order_id")
                 .agg(F.sum("revenue").alias("rev"), F.sum("quantity").alias("u")))
    return (per_order.groupBy("year", "month").agg(money_total("rev").alias("revenue"), F.sum("u").alias("units"),
                                                   F.count(F.lit(1)).alias("orders"))
            .withColumn("avg_order_value", exact_average(F.col("revenue"), F.col("orders"))))


def item_recommendations(order_lines: DataFrame, menu_items: DataFrame, low: int = 5, mid: int = 10,
                         high: int = 15, min_revenue=40) -> DataFrame:
    """Classify each sold item as Removal / Discount / Keep; the first matching rule wins."""
    totals = _item_totals(order_lines, menu_items)
    q, r = F.col("quantity_sold"), F.col("revenue_contribution")
    rules = [
        (q < low, "Removal", "Very Low Sales"),
        ((q <= mid) & (r > F.lit(min_revenue)), "Discount", "High Price Items"),
        (q.between(mid, high), "Discount", "Medium Sales"),
        (q > high, "Keep", "High Sales"),
    ]
    status = reason = None
    for cond, s, why in rules:
        status = F.when(cond, s) if status is None else status.when(cond, s)
        reason = F.when(cond, why) if reason is None else reason.when(cond, why)
    return (totals.select("item_name", "item_id", "quantity_sold", "revenue_contribution",
                          status.alias("status_recommendation"), reason.alias("reason")))


def marketing_tiers(order_lines: DataFrame, menu_items: DataFrame, top: int = 30, moderate: int = 20) -> DataFrame:
    """Units per product name and category (sizes merged) with a marketing tier."""
    sales = priced_sales(order_lines, menu_items)
    q = F.col("total_quantity_sold")
    return (sales.groupBy("item_name", "item_cat").agg(F.sum("quantity").alias("total_quantity_sold"))
            .withColumn("marketing_recommendation",
                        F.when(q >= top, "Top Seller - Focus Marketing")
                        .when(q >= moderate, "Moderate Seller - Some Marketing")
                        .otherwise("Low Seller - Little or No Marketing")))


def price_adjustments(order_lines: DataFrame, menu_items: DataFrame, high: float = 1.2, low: float = 0.8,
                      step: float = 0.05) -> DataFrame:
    """Raise, cut or hold each sold item's price by its units relative to its category mean."""
    sales = priced_sales(order_lines, menu_items)
    units = sales.groupBy("item_id", "item_name", "item_cat", "item_price").agg(F.sum("quantity").alias("units"))
    # One row per sold item, so the category window holds at most the menu's items.
    mean = F.avg("units").over(Window.partitionBy("item_cat"))
    ratio = safe_ratio(F.col("units"), mean)
    d = Decimal(str(step))
    return (units.withColumn("demand_ratio", ratio)
            .withColumn("action", F.when(F.col("demand_ratio") >= high, "Raise")
                        .when(F.col("demand_ratio") <= low, "Cut").otherwise("Hold"))
            .withColumn("new_price", F.when(F.col("action") == "Raise", round_half_up(F.col("item_price") * F.lit(1 + d), 2))
                        .when(F.col("action") == "Cut", round_half_up(F.col("item_price") * F.lit(1 - d), 2))
                        .otherwise(F.col("item_price")).cast("decimal(12,2)"))
            .select("item_id", "item_name", "item_cat", "units", "demand_ratio", "action", "item_price", "new_price"))


def category_channel_mix(order_lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Lines, units and revenue per category and normalised channel."""
    sales = priced_sales(order_lines, menu_items)
    channel = F.coalesce(F.lower(stripped("in_or_out")), F.lit("unknown"))
    return (sales.groupBy("item_cat", channel.alias("channel"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), money_total("revenue").alias("revenue")))


def weekly_sales_trend(order_lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Revenue per Monday-based week and the change from the week seven days before."""
    sales = priced_sales(order_lines, menu_items, timed=True)
    weeks = (sales.groupBy(week_start(F.to_date("created_at")).alias("week_start"))
             .agg(F.count(F.lit(1)).alias("lines"), money_total("revenue").alias("revenue")))
    prev = weeks.select(F.date_add("week_start", 7).alias("week_start"), F.col("revenue").alias("prev_revenue"))
    return (weeks.join(prev, "week_start", "left")
            .withColumn("change_pct", safe_ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"))))


def daily_revenue(order_lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Per sale date: lines, distinct orders, units, priced revenue and lines with unknown items."""
    menu = menu_items.select("item_id", "item_price", F.lit(True).alias("_known"))
    lines = one_per_key(order_lines.filter(F.col("created_at").isNotNull()).join(menu, "item_id", "left"))
    per_order = (lines.groupBy(F.to_date("created_at").alias("sale_date"), "order_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("u"),
                      F.sum(F.col("quantity") * F.col("item_price")).alias("rev"),
                      F.count_if(F.col("_known").isNull()).alias("unk")))
    return (per_order.groupBy("sale_date").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("orders"), F.sum("u").alias("units"),
        money_total("rev").alias("revenue"), F.sum("unk").alias("unknown_item_lines")))


def _top_item_by_daypart(order_lines: DataFrame, menu_items: DataFrame, bands, keep_unbanded: bool,
                         unknown_label: str) -> DataFrame:
    """Most frequent item_id per band (ties by item_id ascending)."""
    lines = distinct_lines(order_lines).select(band(F.hour("created_at"), bands, None).alias("time_of_day"), "item_id")
    if not keep_unbanded:
        lines = lines.filter(F.col("time_of_day").isNotNull())
    counts = lines.groupBy("time_of_day", "item_id").agg(F.count(F.lit(1)).alias("order_count"))
    # Largest count, then smallest item_id: the minimum of (-count, item_id), an
    # aggregate that combines map-side instead of a window over a handful of bands.
    best = F.min(F.struct((-F.col("order_count")).alias("neg"), F.col("item_id").alias("item_id")))
    top = (counts.groupBy("time_of_day").agg(best.alias("_b"))
           .select("time_of_day", F.col("_b.item_id").alias("item_id"), (-F.col("_b.neg")).alias("order_count")))
    named = top.join(menu_items.select("item_id", "item_name"), "item_id", "left")
    return named.select(
        "time_of_day", F.coalesce(F.col("item_id"), F.lit("No Item")).alias("item_id"),
        F.coalesce(F.col("item_name"), F.lit(unknown_label)).alias("item_name"), "order_count"
    )


def top_item_by_daypart_all(order_lines: DataFrame, menu_items: DataFrame, bands=ITEM_BANDS) -> DataFrame:
    """Top item per band, keeping the group of lines outside every band (band null)."""
    return _top_item_by_daypart(order_lines, menu_items, bands, True, "NO Data")


def top_item_by_daypart(order_lines: DataFrame, menu_items: DataFrame, bands=ITEM_BANDS) -> DataFrame:
    """Top item per named band; lines outside the bands are dropped."""
    return _top_item_by_daypart(order_lines, menu_items, bands, False, "No Data")


CUBE = ("month", "item_cat", "channel", "daypart")


def sales_cube(order_lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Lines, orders, units and revenue for every combination of month, category, channel and daypart, with all subtotals.

    ``level`` names the dimensions of a row; the others are null. Lines are brought
    together once, by order. Orders that touch the same cells are then counted
    together, so only the few different sets of cells are spread over the 16
    levels, not the orders.
    """
    menu = menu_items.select("item_id", "item_cat", "item_price")
    cell = F.struct(F.to_date(F.trunc("created_at", "month")).alias("month"), "item_cat",
                    F.coalesce(F.lower(stripped("in_or_out")), F.lit("unknown")).alias("channel"),
                    F.coalesce(band(F.hour("created_at"), COUNT_BANDS, "Other"), F.lit("Other")).alias("daypart"))
    line = F.struct("row_id", cell.alias("cell"), F.col("quantity").cast("long").alias("units"),
                    (F.col("quantity") * F.col("item_price")).cast(TOTAL_MONEY).alias("revenue"))
    # The set drops copies of a line, which share its order.
    orders = order_lines.join(menu, "item_id").groupBy("order_id").agg(F.collect_set(line).alias("lines"))
    alike = (orders.groupBy(F.sort_array(F.array_distinct(F.transform("lines", lambda x: x["cell"]))).alias("cells"))
             .agg(F.count(F.lit(1)).alias("orders")).select("cells", F.lit(0).cast("long").alias("lines"), "orders", F.lit(None).cast("long").alias("units"),
                                                            F.lit(None).cast(TOTAL_MONEY).alias("revenue")))
    sums = (orders.select(F.explode("lines").alias("line")).groupBy("line.cell")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("line.units").alias("units"), money_total("line.revenue").alias("revenue"))
            .select(F.array("cell").alias("cells"), "lines", F.lit(0).cast("long").alias("orders"), "units", "revenue"))

    def at_level(bits: int) -> Column:
        """The distinct cells of a row as seen with only some dimensions."""
        level = [d for i, d in enumerate(CUBE) if bits >> i & 1]
        return F.array_distinct(F.transform("cells", lambda c: F.struct(F.lit(",".join(level)).alias("level"), *[
            (c[d] if d in level else F.lit(None).cast("date" if d == "month" else "string")).alias(d) for d in CUBE])))

    levels = F.flatten(F.array(*[at_level(bits) for bits in range(1 << len(CUBE))]))
    return (sums.unionByName(alike).withColumn("cell", F.explode(levels)).groupBy("cell.level", *[f"cell.{d}" for d in CUBE])
            .agg(F.sum("lines").alias("lines"), F.sum("orders").alias("orders"), F.sum("units").alias("units"), money_total("revenue").alias("revenue")))
