"""Till export feed: validation, quarantine and the idempotent, resumable merge."""

import datetime as dt
import glob
import os
import tempfile

import pytest

from cafeflow.jobs import feed
from tests.conftest import make_df

T = dt.datetime


def raw_feed(spark):
    # Made-up export lines for the test, including deliberately malformed ones.
    return make_df(spark, "order_feed", [
        ("till_01_20241104_1.csv", 2, " 10 ", "ORD1", "2024-11-04 08:00:00", "It001", " 2", "Ann ", "IN"),
        ("till_01_20241104_1.csv", 3, "row_id", "order_id", "created_at", "item_id", "quantity", "cust_name", "in_or_out"),
        ("till_01_20241104_1.csv", 4, None, None, None, None, None, None, None),
        ("till_01_20241104_1.csv", 5, "11", "ORD1", "2024-02-30 08:00:00", "It001", "1", "Ann", "in"),
        ("till_01_20241104_1.csv", 6, "12", "ORD1", "04/11/2024 08:00", "It001", "1", "Ann", "in"),
        ("till_01_20241104_1.csv", 7, "13", "ORD1", "2024-11-04T08:01:00", "It001", "two", "Ann", "in"),
        ("till_01_20241104_1.csv", 8, "14", None, "2024-11-04 08:01:00", "It001", "1", "Ann", "in"),
        ("till_01_20241104_1.csv", 9, "15", "ORD2", "2024-11-04T09:00:00", " It002 ", "1", None, " "),
        ("till_01_20241104_2.csv", 2, "10", "ORD1", "2024-11-04 08:00:00", "It001", "3", "Ann", "out"),
        ("till_01_20241103_2.csv", 2, "1", "ORD0", "2024-11-03 08:00:00", "It001", "7", "Bo", "in"),
    ])


def test_parse_keeps_valid_lines_and_quarantines_the_rest(spark):
    parsed = feed.parse_feed(raw_feed(spark))
    valid = {(r.file_name, r.line_no): r for r in feed.valid_lines(parsed).collect()}
    bad = {(r.line_no, r.reason) for r in feed.quarantined_lines(parsed).collect()}
    assert set(valid) == {("till_01_20241104_1.csv", 2), ("till_01_20241104_1.csv", 9),
                          ("till_01_20241104_2.csv", 2), ("till_01_20241103_2.csv", 2)}
    first = valid[("till_01_20241104_1.csv", 2)]
    assert (first.row_id, first.quantity, first.cust_name, first.in_or_out) == (10, 2, "Ann", "in")
    other = valid[("till_01_20241104_1.csv", 9)]
    assert (other.item_id, other.in_or_out, other.created_at) == ("It002", None, T(2024, 11, 4, 9))
    assert bad == {(5, "bad created_at"), (6, "bad created_at"), (7, "bad quantity"), (8, "missing order_id")}


def merged(spark, base, *feeds, store=None):
    """Rows after merging the feeds one after the other into one store."""
    store = store or os.path.join(tempfile.mkdtemp(), "store")
    for part in feeds:
        result = feed.merge_order_feed(base, part, store)
    return sorted(map(tuple, result.collect()))


def base_lines(spark):
    return make_df(spark, "order_lines", [(1, "ORD0", T(2024, 11, 3, 8), "It001", 1, "Bo", "in")] * 2
                   + [(2, "ORD0", T(2024, 11, 3, 8), "It002", 1, "Bo", "in")])


def test_merge_latest_export_wins_and_reruns_load_nothing(spark):
    store = os.path.join(tempfile.mkdtemp(), "store")
    once = merged(spark, base_lines(spark), raw_feed(spark), store=store)
    rows = {r[0]: r for r in once}
    assert set(rows) == {1, 2, 10, 15}
    assert rows[10][4] == 3 and rows[10][6] == "out"   # the resend (B = 2) wins
    assert rows[1][4] == 7 and rows[2][4] == 1
    before = feed.loads(spark, store)
    assert merged(spark, base_lines(spark), raw_feed(spark), store=store) == once and feed.loads(spark, store) == before
    assert {r.line_no for r in feed.read_quarantine(spark, store).collect()} == {5, 6, 7, 8}


def test_lines_of_a_file_merge_in_any_order(spark):
    base, whole = base_lines(spark), raw_feed(spark)
    once = merged(spark, base, whole)
    late, early = whole.filter("line_no > 4"), whole.filter("line_no <= 4")
    assert merged(spark, base, late, early) == merged(spark, base, early, late) == merged(spark, base, late, whole) == once
    assert merged(spark, base, whole.filter("file_name like '%_2.csv'"), whole.filter("file_name like '%_1.csv'")) == once


@pytest.mark.parametrize("stopped_at", ["first load", "export lines", "quarantine", "note of merged files"])
def test_a_merge_stopped_at_any_point_is_made_good_by_the_next(spark, monkeypatch, stopped_at):
    class Stopped(Exception):
        pass

    base, store = base_lines(spark), os.path.join(tempfile.mkdtemp(), "store")
    add, note, calls = feed.add_lines, feed._note_merged, []

    def stop_after(write, place):
        def run(*args):
            calls.append(place)
            write(*args)
            if (place, calls.count(place)) == {"first load": ("add", 1), "export lines": ("add", 2), "note of merged files": ("note", 2)}.get(stopped_at):
                # What is left of a write that never finished.
                newest = max(glob.glob(os.path.join(store, "lines" if place == "add" else "merged", "*")), key=os.path.getmtime)
                os.unlink(os.path.join(newest, "_SUCCESS"))
                raise Stopped
        return run

    monkeypatch.setattr(feed, "add_lines", stop_after(add, "add"))
    monkeypatch.setattr(feed, "_note_merged", stop_after(note, "note"))
    if stopped_at == "quarantine":
        monkeypatch.setattr(feed, "quarantined_lines", lambda parsed: (_ for _ in ()).throw(Stopped))
    with pytest.raises(Stopped):
        feed.merge_order_feed(base, raw_feed(spark), store)
    monkeypatch.undo()
    assert merged(spark, base, raw_feed(spark), store=store) == merged(spark, base, raw_feed(spark))


def test_csv_export_reads_with_declared_types(spark, tmp_path):
    from cafeflow.sources.csv import read_csv_table
    # Made-up till export in the CSV layout: header, quotes, an empty channel.
    path = tmp_path / "orders.csv"
    path.write_text('row_id,order_id,created_at,item_id,quantity,cust_name,in_or_out\n'
                    '1,ORD1,2024-02-12 08:01:02,It001,1,"Lee, Ann",in\n'
                    '2,ORD1,2024-02-12 08:01:02,It002,2,Ann,\n')
    rows = read_csv_table(spark, str(path), "order_lines").collect()
    assert rows[0].cust_name == "Lee, Ann" and rows[0].created_at == T(2024, 2, 12, 8, 1, 2)
    assert rows[1].quantity == 2 and rows[1].in_or_out is None


def test_white_space_of_any_kind_is_trimmed_and_second_60_rejected(spark):
    # Made-up export lines with deliberately odd white space and an impossible second.
    raw = make_df(spark, "order_feed", [
        ("a.csv", 2, "10\t", "ORD1", "2024-11-04 08:00:59", "\tIt001\r", "2", "Ann ", "IN\r"),
        ("a.csv", 3, "11", "ORD1", "2024-11-04 08:00:60", "It001", "2", "Ann", "in")])
    parsed = feed.parse_feed(raw)
    line = feed.valid_lines(parsed).collect()
    assert [(r.row_id, r.item_id, r.cust_name, r.in_or_out) for r in line] == [(10, "It001", "Ann", "in")]
    assert [r.reason for r in feed.quarantined_lines(parsed).collect()] == ["bad created_at"]


def test_lines_are_stored_as_they_came_beside_loads_kept_by_ranges_of_row_ids(spark, tmp_path):
    store = str(tmp_path / "store")
    lines = make_df(spark, "order_lines", [(i * 5_000_000, f"O{i}", T(2024, 1, 1), "It001", 1, "Ann", "in") for i in range(12)])
    feed.add_lines(lines.repartition(3), store)
    assert len(glob.glob(os.path.join(store, "lines", "load=*", "*.parquet"))) == 3
    older = lines.selectExpr("*", "cast(null as string) src_file", "cast(null as int) src_line", "row_id div 10000000 block")
    older.write.partitionBy("block").parquet(os.path.join(store, "lines", "load=older"))
    assert sorted(map(tuple, feed.read_store(spark, store).collect())) == sorted(map(tuple, lines.collect()))


def test_reading_some_columns_of_the_store_leaves_out_the_others(spark, tmp_path):
    feed.add_lines(base_lines(spark), str(tmp_path))
    few = feed.read_store(spark, str(tmp_path), ("row_id", "quantity"))
    assert sorted(map(tuple, few.collect())) == [(1, 1), (2, 1)]
    assert "cust_name" not in few._jdf.queryExecution().executedPlan().toString()
