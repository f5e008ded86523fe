"""Report entry points over a folder of tables: ``report(spark, folder) -> DataFrame``.

Each function reads the tables it needs (``<folder>/<table>.parquet``) with
their declared schemas and returns the lazy result of one analysis with its
default parameters. Keyword arguments pass through to the analysis. ``folder``
can also be a ``Tables`` object.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cafeflow.jobs import feed, item_sales, nightly, reference_tables
from cafeflow.operators import (approx, attribution, baskets, change_points, cover, customer_models, customers, forecasting,
                                inventory, ordering, outages, profit, quality, reallocation, restatements, sales, sequences,
                                suggestions, workforce)
from cafeflow.session import checkpoint_root
from cafeflow.sources.tables import Tables, table_path
from cafeflow.streaming import jobs as streams
from cafeflow.streaming import quiet


def _t(spark: SparkSession, folder: str | Tables) -> Tables:
    return folder if isinstance(folder, Tables) else Tables(spark, folder)


# Sales
def best_sellers(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return sales.best_sellers(t.order_lines, t.menu_items, **kw)


def revenue_share(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return sales.revenue_share(t.order_lines, t.menu_items, **kw)


def busiest_hours(spark, folder) -> DataFrame:
    t = _t(spark, folder); return sales.busiest_hours(t.order_lines, t.menu_items)


def top_category(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return sales.top_category(t.order_lines, t.menu_items, **kw)


def daypart_counts(spark, folder) -> DataFrame:
    return sales.daypart_counts(_t(spark, folder).order_lines)


def daypart_counts_wide(spark, folder) -> DataFrame:
    return sales.daypart_counts_wide(_t(spark, folder).order_lines)


def monthly_kpis(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return sales.monthly_kpis(t.order_lines, t.menu_items, **kw)


def monthly_kpis_by_year(spark, folder) -> DataFrame:
    t = _t(spark, folder); return sales.monthly_kpis_by_year(t.order_lines, t.menu_items)


def item_recommendations(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return sales.item_recommendations(t.order_lines, t.menu_items, **kw)


def marketing_tiers(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return sales.marketing_tiers(t.order_lines, t.menu_items, **kw)


def price_adjustments(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return sales.price_adjustments(t.order_lines, t.menu_items, **kw)


def category_channel_mix(spark, folder) -> DataFrame:
    t = _t(spark, folder); return sales.category_channel_mix(t.order_lines, t.menu_items)


def weekly_sales_trend(spark, folder) -> DataFrame:
    t = _t(spark, folder); return sales.weekly_sales_trend(t.order_lines, t.menu_items)


def daily_revenue(spark, folder) -> DataFrame:
    t = _t(spark, folder); return sales.daily_revenue(t.order_lines, t.menu_items)


# Customers
def frequent_customers(spark, folder, **kw) -> DataFrame:
    return customers.frequent_customers(_t(spark, folder).order_lines, **kw)


def lapsed_customers(spark, folder, **kw) -> DataFrame:
    return customers.lapsed_customers(_t(spark, folder).order_lines, **kw)


def lapsed_customers_today(spark, folder, **kw) -> DataFrame:
    return customers.lapsed_customers_today(_t(spark, folder).order_lines, **kw)


def lapsed_customers_anti(spark, folder, **kw) -> DataFrame:
    return customers.lapsed_customers_anti(_t(spark, folder).order_lines, **kw)


def loyal_customers(spark, folder, **kw) -> DataFrame:
    return customers.loyal_customers(_t(spark, folder).order_lines, **kw)


def customer_rfm(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return customers.customer_rfm(t.order_lines, t.menu_items, **kw)


def new_vs_returning_customers(spark, folder) -> DataFrame:
    return customers.new_vs_returning_customers(_t(spark, folder).order_lines)


def customer_name_variants(spark, folder) -> DataFrame:
    return customers.customer_name_variants(_t(spark, folder).order_lines)


def order_header_conflicts(spark, folder) -> DataFrame:
    return customers.order_header_conflicts(_t(spark, folder).order_lines)


def basket_size_distribution(spark, folder) -> DataFrame:
    return customers.basket_size_distribution(_t(spark, folder).order_lines)


# Products and baskets
def top_item_by_daypart(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return sales.top_item_by_daypart(t.order_lines, t.menu_items, **kw)


def top_item_by_daypart_all(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return sales.top_item_by_daypart_all(t.order_lines, t.menu_items, **kw)


def item_chains(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return baskets.item_chains(t.order_lines, t.menu_items, **kw)


def frequent_itemsets(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return baskets.frequent_itemsets(t.order_lines, t.menu_items, **kw)


def association_rules(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return baskets.association_rules(t.order_lines, t.menu_items, **kw)


# Workforce
def weekly_hours(spark, folder) -> DataFrame:
    t = _t(spark, folder); return workforce.weekly_hours(t.rota, t.shift, t.staff)


def overtime_staff(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return workforce.overtime_staff(t.rota, t.shift, t.staff, **kw)


def rank_staff_by_hours(spark, folder) -> DataFrame:
    t = _t(spark, folder); return workforce.rank_staff_by_hours(t.rota, t.shift, t.staff)


def shift_rebalance_pairs(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return workforce.shift_rebalance_pairs(t.rota, t.shift, t.staff, **kw)


def shared_shifts(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return workforce.shared_shifts(t.rota, t.shift, t.staff, **kw)


def understaffed_shifts(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return workforce.understaffed_shifts(t.rota, t.shift, t.staff, **kw)


def shifts_worked_since(spark, folder, **kw) -> DataFrame:
    return workforce.shifts_worked_since(_t(spark, folder).rota, **kw)


def shifts_worked(spark, folder) -> DataFrame:
    return workforce.shifts_worked(_t(spark, folder).rota)


def overlapping_shifts(spark, folder) -> DataFrame:
    t = _t(spark, folder); return workforce.overlapping_shifts(t.rota, t.shift)


def shift_coverage_gaps(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return workforce.shift_coverage_gaps(t.rota, t.shift, t.staff, **kw)


def labour_cost_by_week(spark, folder) -> DataFrame:
    t = _t(spark, folder); return workforce.labour_cost_by_week(t.rota, t.shift, t.staff)


def shift_reallocation_plan(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return reallocation.shift_reallocation_plan(t.rota, t.shift, t.staff, **kw)


# Revenue attribution
def top_shift_staff(spark, folder) -> DataFrame:
    t = _t(spark, folder); return attribution.top_shift_staff(t.order_lines, t.menu_items, t.rota, t.shift)


def rank_staff_by_revenue(spark, folder) -> DataFrame:
    t = _t(spark, folder); return attribution.rank_staff_by_revenue(t.order_lines, t.menu_items, t.rota, t.shift)


def shift_revenue(spark, folder) -> DataFrame:
    t = _t(spark, folder); return attribution.shift_revenue(t.order_lines, t.menu_items, t.rota, t.shift)


def shift_labour_cost_ratio(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return attribution.shift_labour_cost_ratio(t.order_lines, t.menu_items, t.rota, t.shift, t.staff)


def sales_per_staff_hour(spark, folder) -> DataFrame:
    t = _t(spark, folder); return attribution.sales_per_staff_hour(t.order_lines, t.menu_items, t.rota, t.shift)


# Stock and ingredients
def low_stock(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return inventory.low_stock(t.ingredients, t.inventory, **kw)


def daily_ingredient_usage(spark, folder) -> DataFrame:
    t = _t(spark, folder); return inventory.daily_ingredient_usage(t.order_lines, t.menu_items, t.recipe, t.ingredients)


def days_until_stockout(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return inventory.days_until_stockout(t.order_lines, t.menu_items, t.recipe, t.ingredients, t.inventory)


def stock_projection(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder)
    return inventory.stock_projection(t.order_lines, t.menu_items, t.recipe, t.ingredients, t.inventory, **kw)


def reorder_plan(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder)
    return inventory.reorder_plan(t.order_lines, t.menu_items, t.recipe, t.ingredients, t.inventory, **kw)


def reorder_simulation(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder)
    return inventory.reorder_simulation(t.order_lines, t.menu_items, t.recipe, t.ingredients, t.inventory, **kw)


def item_ingredient_cost(spark, folder) -> DataFrame:
    t = _t(spark, folder); return inventory.item_ingredient_cost(t.menu_items, t.recipe, t.ingredients)


def item_margin(spark, folder) -> DataFrame:
    t = _t(spark, folder); return inventory.item_margin(t.order_lines, t.menu_items, t.recipe, t.ingredients)


def monthly_profit(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return profit.monthly_profit(t.order_lines, t.menu_items, t.recipe, t.ingredients, t.rota, t.shift, t.staff)


# Data quality
def orphan_order_items(spark, folder) -> DataFrame:
    t = _t(spark, folder); return quality.orphan_order_items(t.order_lines, t.menu_items)


def orphan_rota_keys(spark, folder) -> DataFrame:
    t = _t(spark, folder); return quality.orphan_rota_keys(t.rota, t.staff, t.shift)


def orphan_recipe_keys(spark, folder) -> DataFrame:
    t = _t(spark, folder); return quality.orphan_recipe_keys(t.recipe, t.menu_items, t.ingredients)


def orphan_inventory_ingredients(spark, folder) -> DataFrame:
    t = _t(spark, folder); return quality.orphan_inventory_ingredients(t.inventory, t.ingredients)


def menu_items_never_sold(spark, folder) -> DataFrame:
    t = _t(spark, folder); return quality.menu_items_never_sold(t.menu_items, t.order_lines)


def order_line_duplicates(spark, folder) -> DataFrame:
    return quality.order_line_duplicates(_t(spark, folder).order_lines)


# Approximate summaries
def approx_distinct_customers_by_month(spark, folder, **kw) -> DataFrame:
    return approx.approx_distinct_customers_by_month(_t(spark, folder).order_lines, **kw)


def approx_order_value_quantiles(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return approx.approx_order_value_quantiles(t.order_lines, t.menu_items, **kw)


def approx_heavy_items(spark, folder, **kw) -> DataFrame:
    return approx.approx_heavy_items(_t(spark, folder).order_lines, **kw)


# Loads and feed jobs. Outputs go to a fresh folder under the session's
# checkpoint root (``spark.checkpoint.dir``), which on a cluster is shared storage.
def _run_dir(spark, name: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def ingest_order_feed(spark, folder) -> DataFrame:
    return feed.ingest_order_feed(_t(spark, folder).order_feed, _run_dir(spark, "ingest"))


def merge_order_feed(spark, folder, store: str | None = None) -> DataFrame:
    """Upsert the export feed; give ``store`` to resume or extend an earlier merge."""
    t = _t(spark, folder)
    return feed.merge_order_feed(t.order_lines, t.order_feed, store or _run_dir(spark, "order-store"))


def refresh_item_sales(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Merge the export feed and refresh the daily item sales; give ``out_dir`` to extend an earlier run."""
    t = _t(spark, folder)
    return item_sales.refresh_item_sales(t.order_lines, t.order_feed, t.menu_items, out_dir or _run_dir(spark, "item-sales"))


def load_reference_tables(spark, folder) -> DataFrame:
    return reference_tables.load_reference_tables(spark, folder, _run_dir(spark, "reference"))


def retype_rota_dates(spark, folder) -> DataFrame:
    return reference_tables.retype_rota_dates(_t(spark, folder).rota, _run_dir(spark, "rota-typed"))


def nightly_reports(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Run the nightly report set; give ``out_dir`` to resume a run that stopped."""
    return nightly.run_nightly(spark, folder, out_dir or _run_dir(spark, "nightly"))


# Forecasts and learned customer reports
def item_demand_forecast(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return forecasting.item_demand_forecast(t.order_lines, t.menu_items, **kw)


def ingredient_demand_forecast(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder)
    return forecasting.ingredient_demand_forecast(t.order_lines, t.menu_items, t.recipe, t.ingredients, t.inventory, **kw)


def shift_staffing_forecast(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder)
    return forecasting.shift_staffing_forecast(t.order_lines, t.menu_items, t.rota, t.shift, **kw)


def forecast_backtest(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return forecasting.forecast_backtest(t.order_lines, t.menu_items, t.shift, **kw)


def item_sequences(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return sequences.item_sequences(t.order_lines, t.menu_items, **kw)


def customer_segments(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return customer_models.customer_segments(t.order_lines, t.menu_items, **kw)


def customer_lapse_risk(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return customer_models.customer_lapse_risk(t.order_lines, t.menu_items, **kw)


# Further reports
def shift_revenue_per_head(spark, folder) -> DataFrame:
    t = _t(spark, folder); return attribution.shift_revenue_per_head(t.order_lines, t.menu_items, t.rota, t.shift)


def staff_revenue_share(spark, folder) -> DataFrame:
    t = _t(spark, folder); return attribution.staff_revenue_share(t.order_lines, t.menu_items, t.rota, t.shift)


def feed_quarantine_summary(spark, folder) -> DataFrame:
    return feed.feed_quarantine_summary(_t(spark, folder).order_feed)


def open_shift_cover(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return cover.open_shift_cover(t.rota, t.shift, t.staff, **kw)


def peak_staff_on_duty(spark, folder) -> DataFrame:
    t = _t(spark, folder); return cover.peak_staff_on_duty(t.rota, t.shift, t.staff)


def ingredient_order_schedule(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder)
    return ordering.ingredient_order_schedule(t.order_lines, t.menu_items, t.recipe, t.ingredients, t.inventory, **kw)


def customer_return_curve(spark, folder) -> DataFrame:
    return customers.customer_return_curve(_t(spark, folder).order_lines)


def customer_name_typos(spark, folder) -> DataFrame:
    return customers.customer_name_typos(_t(spark, folder).order_lines)


def sales_cube(spark, folder) -> DataFrame:
    t = _t(spark, folder); return sales.sales_cube(t.order_lines, t.menu_items)


def sales_change_points(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return change_points.sales_change_points(t.order_lines, t.menu_items, **kw)


def menu_outage_forecast(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder)
    return outages.menu_outage_forecast(t.order_lines, t.menu_items, t.recipe, t.ingredients, t.inventory, **kw)


def revenue_restatements(spark, folder) -> DataFrame:
    t = _t(spark, folder); return restatements.revenue_restatements(t.order_lines, t.order_feed, t.menu_items)


def customer_item_suggestions(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return suggestions.customer_item_suggestions(t.order_lines, t.menu_items, **kw)


# Streams, run over everything the table's files hold at the moment.
def _lines(folder) -> str:
    return table_path(folder, "order_lines")


def stream_hourly_revenue(spark, folder) -> DataFrame:
    return streams.run_hourly_revenue(spark, _lines(folder), _t(spark, folder).menu_items, _run_dir(spark, "hourly"))


def stream_daypart_counts(spark, folder) -> DataFrame:
    return streams.run_daypart_counts(spark, _lines(folder), _run_dir(spark, "dayparts"))


def stream_late_lines(spark, folder) -> DataFrame:
    # Files of one table need not be in row_id order, so they form one batch.
    return streams.run_late_lines(spark, _lines(folder), _run_dir(spark, "late"), max_files_per_batch=1 << 30)


def stream_customer_visits(spark, folder) -> DataFrame:
    return streams.run_customer_visits(spark, _lines(folder), _run_dir(spark, "visits"))


def customer_visit_summary(spark, folder) -> DataFrame:
    return streams.run_visit_summary(spark, _lines(folder), _run_dir(spark, "visit-summary"))


def stream_stock_depletion(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return streams.run_stock_depletion(spark, _lines(folder), t.menu_items, t.recipe, t.ingredients, t.inventory, _run_dir(spark, "stock"))


def stream_order_feed(spark, folder) -> DataFrame:
    return streams.run_order_feed(spark, table_path(folder, "order_feed"), _run_dir(spark, "feed"))


def stream_quiet_shifts(spark, folder, **kw) -> DataFrame:
    t = _t(spark, folder); return quiet.run_quiet_shifts(spark, _lines(folder), t.rota, t.shift, _run_dir(spark, "quiet"), **kw)
