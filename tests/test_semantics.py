"""Small invented tables that pin the edge cases of each analysis."""

import datetime as dt
from decimal import Decimal

from cafeflow.operators import attribution, baskets, customers, inventory, quality, sales, workforce
from tests.conftest import make_df

T = dt.datetime
D = dt.date


def menu(spark):
    return make_df(spark, "menu_items", [
        ("It001", "SKU1", "Latte", "Hot Drinks", "Small", Decimal("3.00")),
        ("It002", "SKU2", "Latte", "Hot Drinks", "Large", Decimal("4.00")),
        ("It003", "SKU3", "Scone", "Bakery", "One Size", Decimal("2.50")),
        ("It004", "SKU4", "Mug", None, "One Size", None),
    ])


def lines(spark, rows):
    return make_df(spark, "order_lines", rows)


def test_sales_drop_unknown_and_repeated_lines(spark):
    ol = lines(spark, [
        (1, "O1", T(2024, 1, 1, 8, 0, 0), "It001", 2, "Ann", "in"),
        (1, "O1", T(2024, 1, 1, 8, 0, 0), "It001", 2, "Ann", "in"),   # exported twice
        (2, "O1", T(2024, 1, 1, 8, 0, 0), "it001", 5, "Ann", "in"),   # other case: not on the menu
        (3, "O2", T(2024, 1, 1, 9, 0, 0), "It003", 1, "Bob", "out"),
    ])
    got = {r.item_id: (r.quantity_sold, r.revenue_contribution) for r in sales.best_sellers(ol, menu(spark)).collect()}
    assert got == {"It001": (2, Decimal("6.00")), "It003": (1, Decimal("2.50"))}


def test_top_n_ties_break_on_item_id(spark):
    ol = lines(spark, [(i, f"O{i}", T(2024, 1, 1, 8), it, 1, "A", "in") for i, it in enumerate(["It003", "It001", "It002"])])
    assert [r.item_id for r in sales.best_sellers(ol, menu(spark), n=2).collect()] == ["It001", "It002"]


def test_daypart_bands_and_total(spark):
    hours = [5, 10, 11, 12, 15, 16, 17, 19, 20, None]
    ol = lines(spark, [(i, f"O{i}", None if h is None else T(2024, 1, 1, h), "It001", 1, "A", "in") for i, h in enumerate(hours)])
    long = [(r.order_period, r.order_count) for r in sales.daypart_counts(ol).collect()]
    assert long == [("Morning", 2), ("Afternoon", 2), ("Evening", 2), ("Other", 4), ("Total", 10)]
    wide = sales.daypart_counts_wide(ol).first().asDict()
    assert wide == {"morning": 2, "afternoon": 2, "evening": 2, "other": 3, "total": 9}


def test_daypart_wide_on_empty_input_is_one_zero_row(spark):
    wide = sales.daypart_counts_wide(lines(spark, [])).collect()
    assert [r.asDict() for r in wide] == [{"morning": 0, "afternoon": 0, "evening": 0, "other": 0, "total": 0}]


def test_monthly_average_rounds_half_away_from_zero(spark):
    # 3 orders, revenue 3.05 + 3.00 + 3.00 -> 9.05 / 3 = 3.01666 -> 3.02; a refund line makes a negative month.
    m = make_df(spark, "menu_items", [("It001", "S", "X", "C", "S", Decimal("3.00")), ("It009", "S9", "Y", "C", "S", Decimal("0.05"))])
    ol = lines(spark, [
        (1, "O1", T(2024, 1, 1, 8), "It001", 1, "A", "in"), (2, "O1", T(2024, 1, 1, 8), "It009", 1, "A", "in"),
        (3, "O2", T(2024, 1, 2, 8), "It001", 1, "A", "in"), (4, "O3", T(2023, 1, 3, 8), "It001", 1, "A", "in"),
        (5, "O4", T(2024, 2, 3, 8), "It009", -1, "A", "in"),
    ])
    got = {r.month: (r.revenue_per_month, r.orders_per_month, r.avg_order_value)
           for r in sales.monthly_kpis(ol, m, view_name=None).collect()}
    assert got == {1: (Decimal("9.05"), 4, Decimal("3.02")), 2: (Decimal("-0.05"), -1, Decimal("-0.05"))}


def test_item_rules_first_match_and_gap(spark):
    m = make_df(spark, "menu_items", [(f"It{i}", f"S{i}", f"N{i}", "C", "S", Decimal(p)) for i, p in
                                      [(1, "1.00"), (2, "10.00"), (3, "1.00"), (4, "1.00"), (5, "1.00")]])
    units = {"It1": 4, "It2": 5, "It3": 9, "It4": 10, "It5": 16}
    rows, rid = [], 0
    for item, n in units.items():
        for _ in range(n):
            rid += 1
            rows.append((rid, f"O{rid}", T(2024, 1, 1, 8), item, 1, "A", "in"))
    got = {r.item_id: (r.status_recommendation, r.reason)
           for r in sales.item_recommendations(lines(spark, rows), m).collect()}
    assert got == {"It1": ("Removal", "Very Low Sales"), "It2": ("Discount", "High Price Items"),
                   "It3": (None, None), "It4": ("Discount", "Medium Sales"), "It5": ("Keep", "High Sales")}


def test_top_item_by_daypart_keeps_unbanded_group_and_unknown_winner(spark):
    ol = lines(spark, [
        (1, "O1", T(2024, 1, 1, 8), "It002", 1, "A", "in"), (2, "O2", T(2024, 1, 1, 9), "It001", 1, "A", "in"),
        (3, "O3", T(2024, 1, 1, 22), "ItX", 1, "A", "in"), (4, "O4", None, "ItX", 1, "A", "in"),
    ])
    allb = {r.time_of_day: (r.item_id, r.item_name, r.order_count) for r in sales.top_item_by_daypart_all(ol, menu(spark)).collect()}
    assert allb == {"Morning": ("It001", "Latte", 1), None: ("ItX", "NO Data", 2)}
    named = {r.time_of_day: r.item_id for r in sales.top_item_by_daypart(ol, menu(spark)).collect()}
    assert named == {"Morning": "It001"}


def test_lapsed_forms_follow_not_in_and_anti_join_rules(spark):
    old, new = T(2024, 1, 1, 8), T(2024, 3, 1, 8)
    base = [(1, "O1", old, "It001", 1, "Ann", "in"), (2, "O2", old, "It001", 1, None, "in"), (3, "O3", new, "It001", 1, "Bob", "in")]
    ol = lines(spark, base)
    assert sorted(r.cust_name for r in customers.lapsed_customers(ol).collect()) == ["Ann"]
    assert {r.cust_name for r in customers.lapsed_customers_anti(ol).collect()} == {"Ann", None}
    # a recent unnamed line empties the first form
    ol2 = lines(spark, base + [(4, "O4", new, "It001", 1, None, "in")])
    assert customers.lapsed_customers(ol2).count() == 0
    # nothing recent: every name, null included
    ol3 = lines(spark, base[:2])
    assert {r.cust_name for r in customers.lapsed_customers(ol3).collect()} == {"Ann", None}
    # the cut-off is exclusive: a line exactly at midnight 30 days before is not recent
    edge = lines(spark, [(1, "O1", T(2024, 2, 14, 0, 0, 0), "It001", 1, "Cy", "in")])
    assert [r.cust_name for r in customers.lapsed_customers(edge).collect()] == ["Cy"]


def test_name_key_folds_case_space_and_composition():
    assert customers.name_key_text("  Ann  LEE ") == "ann lee"
    assert customers.name_key_text("Dalé") == customers.name_key_text("Dalé")
    assert customers.name_key_text("Daløur") != customers.name_key_text("Dalour")


def _shift(spark):
    return make_df(spark, "shift", [("SH1", "Monday", "07:00:00", "13:00:00"), ("SH2", "Monday", "13:00:00", "17:00:00"),
                                    ("SH3", "Monday", "20:00:00", "01:00:00")])


def _staff(spark):
    return make_df(spark, "staff", [("S1", "Ann", "Lee", "Barista", Decimal("10.00")),
                                    ("S2", "Bob", None, "Barista", None)])


def test_shift_bounds_are_inclusive_and_overnight_matches_nothing(spark):
    rota = make_df(spark, "rota", [(1, "R1", "2024-01-01", "SH1", "S1"), (2, "R2", "2024-01-01", "SH2", "S2"),
                                   (3, "R3", "2024-01-01", "SH3", "S1"), (4, "R4", "2024-01-01", "SH2", "S1")])
    ol = lines(spark, [(1, "O1", T(2024, 1, 1, 13, 0, 0), "It001", 1, "A", "in"),    # handover: both shifts
                       (2, "O2", T(2024, 1, 1, 17, 0, 0), "It001", 1, "A", "in"),    # closing second
                       (3, "O3", T(2024, 1, 1, 17, 0, 45), "It001", 1, "A", "in"),   # after closing: none
                       (4, "O4", T(2024, 1, 1, 23, 0, 0), "It001", 1, "A", "in")])   # overnight shift: none
    got = {(r.shift_id, r.lines, r.total_revenue) for r in attribution.shift_revenue(ol, menu(spark), rota, _shift(spark)).collect()}
    assert got == {("SH1", 1, Decimal("3.00")), ("SH2", 2, Decimal("6.00")), ("SH3", 0, Decimal("0.00"))}
    top = attribution.top_shift_staff(ol, menu(spark), rota, _shift(spark)).collect()
    # SH2 has two people, so each sale counts twice: 12.00
    assert sorted((r.staff_id, r.total_shift_revenue) for r in top) == [("S1", Decimal("12.00")), ("S2", Decimal("12.00"))]
    ranks = {r.staff_id: (r.total_orders, r.total_revenue, r.revenue_rank)
             for r in attribution.rank_staff_by_revenue(ol, menu(spark), rota, _shift(spark)).collect()}
    assert ranks == {"S1": (2, Decimal("9.00"), 1), "S2": (2, Decimal("6.00"), 2)}


def test_worked_hours_overtime_and_names(spark):
    rota = make_df(spark, "rota", [(1, "R1", "2024-01-01", "SH1", "S1"), (2, "R2", "2024-01-01", "SH1", "S2"),
                                   (3, "R3", "2024-01-01", "SH1", "S9"), (4, "R4", "2024-01-01", "SH2", "S1"),
                                   (5, "R5", "2024-01-01", "SH3", "S1")])
    wk = {r.staff_id: (r.week_start, r.total_worked_hours) for r in workforce.weekly_hours(rota, _shift(spark), _staff(spark)).collect()}
    assert wk == {"S1": (D(2024, 1, 1), 6 + 4 - 19.0), "S2": (D(2024, 1, 1), 6.0)}
    shared = workforce.shared_shifts(rota, _shift(spark), _staff(spark)).collect()
    assert [(r.shift_id, r.employees, r.employees_count) for r in shared] == [("SH1", "Ann Lee", 2)]
    over = workforce.overlapping_shifts(rota, _shift(spark)).collect()
    assert over == []
    gaps = {(r.shift_id, r.employees_count) for r in workforce.shift_coverage_gaps(rota, _shift(spark), _staff(spark)).collect()}
    assert gaps == {("SH2", 1), ("SH3", 1)}


def test_overlapping_shifts_need_a_real_intersection(spark):
    shift = make_df(spark, "shift", [("A", "Saturday", "07:00:00", "13:00:00"), ("B", "Saturday", "11:00:00", "15:00:00"),
                                     ("C", "Saturday", "13:00:00", "17:00:00"), ("D", "Saturday", "20:00:00", "01:00:00"),
                                     ("E", "Saturday", "23:00:00", "23:30:00")])
    rota = make_df(spark, "rota", [(i, f"R{i}", "2024-01-06", s, "S1") for i, s in enumerate("ABCDE")]
                   + [(9, "R9", "2024-01-06", "A", "S1")])
    got = {(r.first_shift_id, r.second_shift_id, r.overlap_minutes) for r in workforce.overlapping_shifts(rota, shift).collect()}
    assert got == {("A", "B", 120), ("B", "C", 120), ("D", "E", 30)}


def test_rank_staff_by_hours_is_dense(spark):
    rota = make_df(spark, "rota", [(1, "R1", "2024-01-01", "SH1", "S1"), (2, "R2", "2024-01-01", "SH1", "S2"),
                                   (3, "R3", "2024-01-08", "SH2", "S1")])
    got = sorted((r.staff_id, r.total_worked_hours, r.rank_top_working_employees)
                 for r in workforce.rank_staff_by_hours(rota, _shift(spark), _staff(spark)).collect())
    assert got == [("S1", 4.0, 2), ("S1", 6.0, 1), ("S2", 6.0, 1)]


def test_item_chains_count_multiplicity_and_same_name(spark):
    ol = lines(spark, [(1, "O1", T(2024, 1, 1, 8), "It001", 1, "A", "in"), (2, "O1", T(2024, 1, 1, 8), "It002", 1, "A", "in"),
                       (3, "O1", T(2024, 1, 1, 8), "It003", 1, "A", "in"), (4, "O1", T(2024, 1, 1, 8), "It003", 1, "A", "in"),
                       (5, "O2", T(2024, 1, 1, 8), "It001", 1, "A", "in"), (6, "O2", T(2024, 1, 1, 8), "ItZ", 1, "A", "in")])
    got = {(r.item_chain, r.chain_length): r.frequency for r in baskets.item_chains(ol, menu(spark)).collect()}
    assert got == {("Latte->Latte", 2): 1, ("Latte->Scone", 2): 4, ("Latte->Latte->Scone", 3): 2}


def test_order_line_duplicates_flags_disagreeing_copies(spark):
    ol = lines(spark, [(1, "O1", None, "It001", 1, None, "in"), (1, "O1", None, "It001", 1, None, "in"),
                       (2, "O2", T(2024, 1, 1, 8), "It001", 1, "A", "in"), (2, "O2", T(2024, 1, 1, 8), "It001", 2, "A", "in"),
                       (3, "O3", T(2024, 1, 1, 8), "It001", 1, "A", "in")])
    got = {r.row_id: (r.copies, r.identical) for r in quality.order_line_duplicates(ol).collect()}
    assert got == {1: (2, True), 2: (2, False)}


def test_stock_simulation_orders_once_until_arrival():
    rows = inventory.simulate_stock("I", usage=10.0, stock=100.0, weight=50.0, horizon=12, lead_days=3, safety_days=2)
    ordered = [(r[1], r[4]) for r in rows if r[4]]
    arrived = [(r[1], r[5]) for r in rows if r[5]]
    # reorder point 50: day 5 ends at 50 (not below), day 6 ends at 40 -> order ceil((50 + 30 - 40) / 50) = 1 pack
    assert ordered[0] == (6, 1) and arrived[0] == (9, 1)
    assert all(r[3] >= 0 for r in rows)
    # while an order is outstanding no second order is placed
    assert not any(6 < d < 9 for d, _ in ordered)


def test_monthly_average_of_tiny_amounts_is_rounded_once(spark):
    from cafeflow.functions.columns import exact_average
    from pyspark.sql import functions as F
    cases = [("1000.00", 200001, "0.00"), ("1000.00", 200000, "0.01"), ("-1000.00", 200000, "-0.01"), ("-1000.00", 200001, "0.00"),
             ("0.05", 2, "0.03"), (None, 3, None)]
    df = spark.createDataFrame([(None if t is None else Decimal(t), n) for t, n, _ in cases], "t decimal(38,2), n long")
    assert [r[0] for r in df.select(exact_average(F.col("t"), F.col("n"))).collect()] == [None if w is None else Decimal(w) for *_, w in cases]


def test_an_order_across_overlapping_shifts_counts_once_for_a_person_on_both(spark):
    shift = make_df(spark, "shift", [("A", "Saturday", "07:00:00", "13:00:00"), ("B", "Saturday", "11:00:00", "15:00:00")])
    rota = make_df(spark, "rota", [(1, "R1", "2024-01-06", "A", "S1"), (2, "R2", "2024-01-06", "B", "S1"), (3, "R3", "2024-01-06", "B", "S2")])
    ol = lines(spark, [(1, "O1", T(2024, 1, 6, 12), "It001", 1, "A", "in"), (2, "O2", T(2024, 1, 6, 8), "It001", 1, "A", "in"),
                       (3, "O3", T(2024, 1, 6, 14), "It001", 1, "A", "in")])
    got = {r.staff_id: (r.total_orders, r.total_revenue) for r in attribution.rank_staff_by_revenue(ol, menu(spark), rota, shift).collect()}
    assert got == {"S1": (3, Decimal("12.00")), "S2": (2, Decimal("6.00"))}


def test_loyal_customers_need_lines_and_days(spark):
    def visits(start, name, days, per_day):
        return [(start + d * 10 + i, f"O{start}{d}", T(2024, 1, 1 + d, 8), "none", 1, name, "in") for d in range(days) for i in range(per_day)]
    rows = visits(0, "Ann", 5, 2) + visits(100, "Bob", 4, 4) + visits(200, "Cy", 9, 1) + visits(300, None, 6, 2) + visits(400, "ann", 5, 1)
    got = {(r.cust_name, r.total_orders, r.distinct_order_days) for r in customers.loyal_customers(lines(spark, rows + rows[:5])).collect()}
    assert got == {("Ann", 10, 5), (None, 12, 6)}


def test_customers_lapsed_today_count_back_from_the_current_date(spark):
    today = dt.datetime.combine(dt.date.today(), dt.time(8))
    rows = [(1, "O1", today - dt.timedelta(31), "It001", 1, "Ann", "in"), (2, "O2", today - dt.timedelta(5), "It001", 1, "Bob", "in"),
            (3, "O3", today - dt.timedelta(90), "It001", 1, "Bob", "in"), (4, "O4", None, "It001", 1, "Cy", "in")]
    assert sorted(r.cust_name for r in customers.lapsed_customers_today(lines(spark, rows)).collect()) == ["Ann", "Cy"]


def test_marketing_tiers_merge_sizes_at_the_thresholds(spark):
    ol = lines(spark, [(1, "O1", T(2024, 1, 1, 8), "It001", 10, "A", "in"), (2, "O1", T(2024, 1, 1, 8), "It002", 20, "A", "in"),
                       (3, "O2", T(2024, 1, 1, 8), "It003", 29, "A", "in"), (4, "O3", T(2024, 1, 1, 8), "It004", None, "A", "in")])
    got = {r.item_name: (r.total_quantity_sold, r.marketing_recommendation.split()[0]) for r in sales.marketing_tiers(ol, menu(spark)).collect()}
    assert got == {"Latte": (30, "Top"), "Scone": (29, "Moderate"), "Mug": (None, "Low")}


def test_rebalance_pairs_leave_out_people_at_the_target(spark):
    staff = make_df(spark, "staff", [(s, s.lower(), None, "Barista", None) for s in ("S1", "S2", "S3", "S4")])
    rota = make_df(spark, "rota", [(1, "R1", "2024-01-01", "SH1", "S1"), (2, "R2", "2024-01-01", "SH2", "S1"), (3, "R3", "2024-01-01", "SH1", "S2"),
                                   (4, "R4", "2024-01-01", "SH2", "S3")])
    got = [(r.overworked_id, r.underworked_id, r.underworked_firstname, r.suggestion)
           for r in workforce.shift_rebalance_pairs(rota, _shift(spark), staff, target_hours=6).collect()]
    assert got == [("S1", "S3", "s3", "Consider Shift reallocation")]


def test_name_variants_list_spellings_and_lines(spark):
    names = ["Ann Lee", "ann  lee ", "ANN LEE", "Ann Lee", "Bob", "Bób", None]
    ol = lines(spark, [(i, f"O{i}", None, "It001", 1, n, "in") for i, n in enumerate(names)] + [(0, "O0", None, "It001", 1, "Ann Lee", "in")])
    got = [(r.name_key, r.spellings, r.lines) for r in customers.customer_name_variants(ol).collect()]
    assert got == [("ann lee", ["ANN LEE", "Ann Lee", "ann  lee "], 4)]


def test_reorder_simulation_of_a_table_with_an_empty_pack(spark):
    ol = lines(spark, [(1, "O1", T(2024, 1, 1, 8), "It001", 2, "A", "in")])
    recipe = make_df(spark, "recipe", [(1, "SKU1", "ING1", 5), (2, "SKU1", "ING2", 5), (3, "SKU1", "ING3", 5)])
    ingredients = make_df(spark, "ingredients", [("ING1", "Milk", 20, "ml", None), ("ING2", "Air", 0, "ml", None), ("ING3", "Tea", None, "ml", None)])
    stock = make_df(spark, "inventory", [("I1", "ING1", 1)])
    got = {(r.ing_id, r.day): (r.start_stock, r.end_stock, r.packs_ordered, r.packs_arriving) for r in inventory.reorder_simulation(
        ol, menu(spark), recipe, ingredients, stock, horizon=3, lead_days=1, safety_days=1).collect()}
    # Ten a day and 20 in stock: below 20 after day 1, so ceil((20 + 10 - 10) / 20) = 1 pack comes on day 2.
    assert got == {("ING1", 1): (20.0, 10.0, 1, 0), ("ING1", 2): (30.0, 20.0, 0, 1), ("ING1", 3): (20.0, 10.0, 1, 0),
                   ("ING2", 1): (0.0, 0.0, 0, 0), ("ING2", 2): (0.0, 0.0, 0, 0), ("ING2", 3): (0.0, 0.0, 0, 0)}


def test_item_sequences_follow_time(spark):
    from cafeflow.operators.sequences import item_sequences
    def at(name, *items):  # one item an hour; items in a tuple are bought together
        return [(name, h, i) for h, together in enumerate(items) for i in (together if isinstance(together, tuple) else (together,))]
    bought = at("Ann", "It001", "It003", "It002") + at("Bob", "It001", ("It003", "It002")) + at("Cy", "It002", "It001") + at("Di", "It001", "It001", "it003")
    ol = lines(spark, [(n, f"O{n}", T(2024, 1, 1, 8 + h), i, 1, name, "in") for n, (name, h, i) in enumerate(bought)])
    got = {tuple(r["items"]): (r.customers, r.support) for r in item_sequences(ol, menu(spark), min_support=0.25).collect()}
    assert got == {("It001", "It003"): (2, 0.5), ("It001", "It002"): (2, 0.5), ("It003", "It002"): (1, 0.25), ("It002", "It001"): (1, 0.25),
                   ("It001", "It001"): (1, 0.25), ("It001", "It003", "It002"): (1, 0.25)}
