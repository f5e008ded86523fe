"""Randomised small inputs checked against plain-Python statements of the same rules."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cafeflow.operators import customers, sales
from tests.conftest import make_df

NAMES = st.sampled_from(["Ann", "ann", "Bob", " Bob", None])
TIMES = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2024, 1, 1), max_value=dt.datetime(2024, 4, 30)).map(
    lambda t: t.replace(microsecond=0)))
LINES = st.lists(st.tuples(NAMES, TIMES, st.integers(0, 23)), min_size=0, max_size=25)


def _frame(spark, rows):
    data = []
    for i, (name, ts, hour) in enumerate(rows):
        t = None if ts is None else ts.replace(hour=hour)
        data.append((i, f"O{i}", t, "It001", 1, name, "in"))
        if i % 5 == 0:
            data.append((i, f"O{i}", t, "It001", 1, name, "in"))  # an exported copy
    return make_df(spark, "order_lines", data), [(n, None if ts is None else ts.replace(hour=h)) for n, ts, h in rows]


@settings(max_examples=10, deadline=None)
@given(LINES)
def test_lapsed_forms_follow_sql_rules(spark, rows):
    df, plain = _frame(spark, rows)
    cut = dt.datetime(2024, 2, 14)
    recent = [n for n, t in plain if t is not None and t > cut]
    names = {n for n, _ in plain}
    if any(n is None for n in recent):
        expected_in = set()
    elif not recent:
        expected_in = names
    else:
        expected_in = {n for n in names if n is not None and n not in recent}
    assert {r.cust_name for r in customers.lapsed_customers(df).collect()} == expected_in
    expected_anti = {n for n in names if n is None or n not in recent}
    assert {r.cust_name for r in customers.lapsed_customers_anti(df).collect()} == expected_anti


@settings(max_examples=10, deadline=None)
@given(LINES)
def test_daypart_counts_follow_band_rules(spark, rows):
    df, plain = _frame(spark, rows)

    def band(t):
        if t is None:
            return "Other"
        h = t.hour
        return "Morning" if 5 <= h <= 10 else "Afternoon" if 12 <= h <= 15 else "Evening" if 17 <= h <= 19 else "Other"

    expected = {}
    for _, t in plain:
        expected[band(t)] = expected.get(band(t), 0) + 1
    expected["Total"] = len(plain)
    got = {r.order_period: r.order_count for r in sales.daypart_counts(df).collect()}
    assert got == expected
