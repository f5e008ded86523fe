"""Nightly report run: one snapshot of the tables, one folder per report, resumable.

1. The input tables are copied once into ``<out>/snapshot`` (order lines with
   each row_id once), so every report reads the same data, the de-duplication
   shuffle happens once, and the reports' lineage starts at the snapshot. An
   order's lines lie in one file, so reports combine them before they move them.
2. Each report is written to ``<out>/reports/<name>``. Spark writes a
   ``_SUCCESS`` marker last; a report whose marker exists is skipped when the
   run is restarted. A folder that a stopped run left half written stays as it
   is, and the report goes to ``<name>-2`` beside it.
"""

from __future__ import annotations

import itertools
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cafeflow.plans import reports
from cafeflow.plans.model import LINE_COLUMNS, lines_by_order
from cafeflow.sources.tables import REFERENCE_TABLES, Tables, exists, read_table, table_path

NIGHTLY_REPORTS = (
    "best_sellers", "revenue_share", "busiest_hours", "top_category", "daypart_counts", "daypart_counts_wide",
    "monthly_kpis_by_year", "item_recommendations", "marketing_tiers", "price_adjustments", "category_channel_mix",
    "weekly_sales_trend", "daily_revenue", "frequent_customers", "loyal_customers", "customer_rfm",
    "new_vs_returning_customers", "top_item_by_daypart", "item_chains", "weekly_hours", "overtime_staff",
    "shared_shifts", "understaffed_shifts", "shift_coverage_gaps", "labour_cost_by_week", "shift_revenue",
    "rank_staff_by_revenue", "shift_labour_cost_ratio", "sales_per_staff_hour", "low_stock", "days_until_stockout",
    "reorder_plan", "item_margin", "orphan_order_items", "orphan_rota_keys", "orphan_recipe_keys",
    "menu_items_never_sold",
)

SUMMARY_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("path", T.StringType()),
])


def _done(spark: SparkSession, path: str) -> bool:
    return exists(spark, os.path.join(path, "_SUCCESS"))


def _place(spark: SparkSession, path: str, last: str = "") -> tuple[str, bool]:
    """Folder for ``path`` and whether it is complete: the first of path, path-2, ... that is not half written.

    ``last`` names the part of the folder that is written last.
    """
    for number in itertools.count(1):
        folder = path if number == 1 else f"{path}-{number}"
        if _done(spark, os.path.join(folder, last)):
            return folder, True
        if not exists(spark, folder):
            return folder, False


def take_snapshot(spark: SparkSession, source_dir: str, snapshot_dir: str) -> str:
    """Copy the inputs into ``snapshot_dir`` unless a complete copy is already there; returns its folder."""
    folder, done = _place(spark, snapshot_dir, table_path("", "order_lines"))
    if not done:
        for name in REFERENCE_TABLES:
            read_table(spark, source_dir, name).write.parquet(table_path(folder, name))
        lines_by_order(read_table(spark, source_dir, "order_lines"), LINE_COLUMNS).write.parquet(table_path(folder, "order_lines"))
    return folder


def run_nightly(spark: SparkSession, source_dir: str, out_dir: str, names=NIGHTLY_REPORTS,
                parallelism: int = 4) -> DataFrame:
    """Run the report set; returns one row per report with its status, row count and folder."""
    snapshot = Tables(spark, take_snapshot(spark, source_dir, os.path.join(out_dir, "snapshot")), distinct_lines=True)

    def run_one(name: str):
        path, done = _place(spark, os.path.join(out_dir, "reports", name))
        try:
            if not done:
                getattr(reports, name)(spark, snapshot).write.parquet(path)
            return (name, "kept" if done else "written", spark.read.parquet(path).count(), path)
        except Exception as error:  # the other reports still count, and the next run tries this one again
            return (name, f"failed: {type(error).__name__}", None, path)

    # Reports are independent Spark jobs; submitting a few at once keeps the
    # cluster busy while small reports finish.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        summary = list(pool.map(run_one, names))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
