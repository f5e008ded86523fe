"""Monthly profit: revenue less ingredient cost and wages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafeflow.functions.columns import TOTAL_MONEY
from cafeflow.operators.inventory import item_ingredient_cost
from cafeflow.plans.model import assignments, priced_sales


def monthly_profit(order_lines, menu_items, recipe, ingredients, rota, shift, staff) -> DataFrame:
    """Revenue, ingredient cost, wages and profit per year and month with a sale or a worked shift.

    ``uncosted_revenue`` is the part of the revenue whose ingredient cost is not
    known, so profit is overstated by what those items cost. Assignments entered
    twice are paid once, and shifts past midnight are paid to their end.
    """
    month = ["year", "month"]
    sales = priced_sales(order_lines, menu_items, timed=True)
    # Lines are summed per month and item first, so costs meet a few rows per month.
    per_item = (sales.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"), "item_id")
                .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")))
    cost = item_ingredient_cost(menu_items, recipe, ingredients).select("item_id", "unit_cost")
    sold = (per_item.join(cost, "item_id", "left").groupBy(*month)
            .agg(F.sum("revenue").alias("revenue"), F.sum(F.when(F.col("unit_cost").isNull(), F.col("revenue"))).alias("uncosted_revenue"),
                 F.sum(F.col("units") * F.col("unit_cost")).alias("ingredient_cost")))
    wages = (assignments(rota, shift, staff).join(staff.select("staff_id", "sal_per_hour"), "staff_id")
             .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
             # Summed exactly (seconds x hourly rate as decimal), converted to hours once at the end.
             .agg((F.sum((F.col("end_sec") - F.col("start_sec")) * F.col("sal_per_hour")).cast("double") / 3600.0).alias("labour_cost")))
    none = F.lit(0)
    return (sold.join(wages, month, "full")
            .select(*month, *[F.coalesce(c, none).cast(TOTAL_MONEY).alias(c) for c in ("revenue", "uncosted_revenue")],
                    *[F.coalesce(c, none).cast("double").alias(c) for c in ("ingredient_cost", "labour_cost")])
            .withColumn("profit", F.col("revenue").cast("double") - F.col("ingredient_cost") - F.col("labour_cost")))
