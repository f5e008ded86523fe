"""Approximate summaries that stay cheap at scale (sketch-based aggregates)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafeflow.functions.columns import attach_scalars

from cafeflow.plans.model import priced_sales


def approx_distinct_customers_by_month(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per year and month (no de-duplication needed)."""
    named = order_lines.filter(F.col("cust_name").isNotNull() & F.col("created_at").isNotNull())
    return (named.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
            .agg(F.approx_count_distinct("cust_name", rsd).alias("customers")))


def approx_order_value_quantiles(order_lines: DataFrame, menu_items: DataFrame, probabilities=(0.5, 0.9, 0.99),
                                 accuracy: int = 10000) -> DataFrame:
    """Quantiles of order value from a mergeable quantile summary (rank error ~ 1/accuracy)."""
    values = (priced_sales(order_lines, menu_items).groupBy("order_id").agg(F.sum("revenue").alias("v"))
              .filter(F.col("v").isNotNull()))
    probs = [float(p) for p in probabilities]
    q = values.agg(F.percentile_approx(F.col("v").cast("double"), probs, accuracy).alias("q"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"),
                                          F.col("q").alias("order_value"))).alias("z")).select(
        F.col("z.probability").alias("probability"), F.col("z.order_value").alias("order_value"))


def approx_heavy_items(order_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Items holding more than ``share`` of all rows, with their row counts.

    One scan: counts are combined map-side per item id, and the total is the sum
    of those per-item counts, so the order lines are read once.
    """
    per_item = order_lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines"))
    total = per_item.agg(F.sum("lines").alias("_n"))
    return (attach_scalars(per_item, total).filter(F.col("lines") > F.col("_n") * share)
            .select("item_id", "lines"))
