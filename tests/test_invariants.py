"""Relations between reports that must hold on any data."""

import os

import pytest

from cafeflow.operators import workforce
from cafeflow.plans import reports
from cafeflow.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_daypart_bands_add_up(spark, folder):
    rows = dict((r.order_period, r.order_count) for r in reports.daypart_counts(spark, folder).collect())
    total = rows.pop("Total")
    assert sum(rows.values()) == total
    wide = reports.daypart_counts_wide(spark, folder).first()
    assert wide.morning + wide.afternoon + wide.evening + wide.other == wide.total


def test_revenue_agrees_across_reports(spark, folder):
    hourly = sum(r.total_sales for r in reports.busiest_hours(spark, folder).collect()
                 if r.busiest_hours is not None and r.total_sales is not None)
    monthly = sum(r.revenue for r in reports.monthly_kpis_by_year(spark, folder).collect() if r.revenue is not None)
    daily = sum(r.revenue for r in reports.daily_revenue(spark, folder).collect() if r.revenue is not None)
    assert hourly == monthly == daily


def test_shared_and_understaffed_partition_staffed_shifts(spark, folder):
    t = Tables(spark, folder)
    shared = {(r.shift_id, r.date) for r in reports.shared_shifts(spark, folder).collect()}
    under = {(r.shift_id, r.date) for r in reports.understaffed_shifts(spark, folder).collect()}
    every = {(r.shift_id, r.date) for r in workforce.shared_shifts(t.rota, t.shift, t.staff, min_staff=1).collect()}
    assert not shared & under
    assert shared | under == every


def test_basket_shares_sum_to_one(spark, folder):
    rows = reports.basket_size_distribution(spark, folder).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9


def test_shift_revenue_counts_each_sale_once_per_shift(spark, folder):
    per_shift = {(r.shift_id, r.shift_date): r.total_revenue for r in reports.shift_revenue(spark, folder).collect()}
    top = reports.top_shift_staff(spark, folder).collect()
    for r in top:
        heads = sum(1 for x in top if (x.shift_id, x.shift_date) == (r.shift_id, r.shift_date))
        assert r.total_shift_revenue == per_shift[(r.shift_id, r.shift_date)] * heads
