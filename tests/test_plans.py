"""Plan shape: filters and projections reach the scan, no nested-loop joins over order lines,
no Python evaluation where built-in expressions suffice."""

import os

import pytest

from cafeflow.plans import model, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PURE_JVM = ["best_sellers", "busiest_hours", "monthly_kpis_by_year", "daypart_counts", "item_chains", "top_shift_staff",
            "shift_revenue", "sales_per_staff_hour", "daily_ingredient_usage", "weekly_hours",
            "lapsed_customers", "loyal_customers", "customer_rfm", "order_line_duplicates"]


@pytest.mark.parametrize("name", PURE_JVM)
def test_no_python_and_no_nested_loop_over_lines(spark, data_root, name):
    plan = plan_text(getattr(reports, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            pytest.fail(f"nested-loop join in {name}: {line}")


def test_order_line_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_text(reports.busiest_hours(spark, os.path.join(data_root, "sf0.001")))
    scans = [ln for ln in plan.splitlines() if "order_lines.parquet" in ln]
    assert scans and all("cust_name" not in ln and "in_or_out" not in ln for ln in scans)


def test_date_filter_is_pushed_to_the_scan(spark, data_root):
    from cafeflow.sources.tables import Tables
    from cafeflow.operators import sales
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(sales.monthly_kpis(t.order_lines, t.menu_items, view_name=None))
    assert "PushedFilters: [IsNotNull(created_at)" in plan or "IsNotNull(created_at)" in plan


def test_orders_and_lines_never_meet_the_rota(spark, data_root):
    from cafeflow.operators import attribution
    from cafeflow.sources.tables import Tables
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(attribution.staff_sales(t.order_lines, t.menu_items, t.rota, t.shift))
    assert "order_lines.parquet" in plan and "Python" not in plan and "NestedLoop" not in plan
    joins = [ln for ln in plan.splitlines() if "Join" in ln and "sale_date" in ln]
    assert joins and all("order_id" not in ln for ln in joins)


@pytest.mark.parametrize("name", ["lapsed_customers", "lapsed_customers_today", "lapsed_customers_anti", "new_vs_returning_customers"])
def test_reports_of_names_do_not_shuffle_by_row_id(spark, data_root, name):
    plan = plan_text(getattr(reports, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "order_lines.parquet" in plan and "row_id" not in plan


@pytest.mark.parametrize("name", ["best_sellers", "daypart_counts", "customer_rfm", "item_chains", "shift_revenue", "top_item_by_daypart"])
def test_reports_over_distinct_lines_do_not_shuffle_by_row_id(spark, data_root, name):
    from cafeflow.sources.tables import Tables
    folder = os.path.join(data_root, "sf0.001")
    plan = plan_text(getattr(reports, name)(spark, Tables(spark, folder, distinct_lines=True)))
    assert "order_lines.parquet" in plan and "hashpartitioning(row_id" not in plan
    assert "hashpartitioning(row_id" in plan_text(getattr(reports, name)(spark, folder))


def test_basket_sizes_shuffle_lines_once_by_order(spark, data_root, monkeypatch):
    monkeypatch.setattr(model, "LINES_OF_TASK", 500)
    plan = plan_text(reports.basket_size_distribution(spark, os.path.join(data_root, "sf0.001")))
    assert "hashpartitioning(order_id" in plan and "hashpartitioning(row_id" not in plan


def test_a_summary_of_visits_joins_nothing(spark):
    from cafeflow.streaming import jobs
    slices = spark.createDataFrame([], jobs.SLICE_SCHEMA)
    assert "Join" not in jobs.visit_summary(jobs.visits(slices, 1800))._jdf.queryExecution().optimizedPlan().toString()


def test_visits_keep_no_lists_of_lines(spark):
    from cafeflow.sources.tables import SCHEMAS
    from cafeflow.streaming import jobs
    slices = jobs.visit_slices(spark.createDataFrame([], SCHEMAS["order_lines"]), 1800)
    for plan in map(plan_text, (slices, jobs.visits(slices, 1800), jobs.visit_summary(jobs.visits(slices, 1800, orders=False)))):
        assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_more_lines_make_more_baskets_tasks_not_larger_ones(spark, data_root, monkeypatch):
    from cafeflow.operators import baskets
    from cafeflow.sources.tables import Tables
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    monkeypatch.setattr(model, "LINES_OF_TASK", 500)
    found = baskets._checkpointed_baskets(t.order_lines, t.menu_items)
    assert found.rdd.getNumPartitions() == 1 + t.order_lines.count() // 500


def test_item_chains_move_an_orders_lines_once(spark, data_root):
    from cafeflow.sources.tables import Tables
    plan = plan_text(reports.item_chains(spark, Tables(spark, os.path.join(data_root, "sf0.001"), distinct_lines=True)))
    assert plan.count("hashpartitioning(order_id") == 1


def test_new_and_returning_customers_join_nothing(spark, data_root):
    assert "Join" not in plan_text(reports.new_vs_returning_customers(spark, os.path.join(data_root, "sf0.001")))


def test_staff_sales_move_no_amounts_by_order(spark, data_root):
    from cafeflow.operators import attribution
    from cafeflow.sources.tables import Tables
    t = Tables(spark, os.path.join(data_root, "sf0.001"), distinct_lines=True)
    plan = plan_text(attribution.staff_sales(t.order_lines, t.menu_items, t.rota, t.shift))
    assert all("sum(" not in ln for ln in plan.splitlines() if "Aggregate" in ln and "order_id" in ln)


def test_item_sets_are_counted_before_they_move(spark):
    from cafeflow.operators import baskets
    plan = plan_text(baskets._set_counts(spark.createDataFrame([(["It001"],)], "items array<string>")))
    exchange = plan.index("hashpartitioning(items")
    assert "partial_count" not in plan[:exchange] and "partial_count" in plan[exchange:]
