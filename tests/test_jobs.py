"""Jobs that write tables: typed reference loads and the resumable nightly run."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cafeflow.jobs import nightly, reference_tables
from cafeflow.plans import model
from cafeflow.sources.tables import read_table


def test_reference_loads_are_typed_and_checked(spark, data_root):
    out = tempfile.mkdtemp()
    report = {r.table_name: r for r in reference_tables.load_reference_tables(spark, os.path.join(data_root, "odd"), out).collect()}
    assert set(report) == {"menu_items", "shift", "staff", "rota", "ingredients", "inventory", "recipe"}
    rota = spark.read.parquet(os.path.join(out, "rota"))
    assert rota.schema["date"].dataType == T.DateType()
    shift = spark.read.parquet(os.path.join(out, "shift"))
    assert {"start_sec", "end_sec"} <= set(shift.columns)
    assert report["rota"].rows_read == rota.count()


def test_nightly_run_resumes_without_recomputing(spark, data_root):
    out = tempfile.mkdtemp()
    names = ("best_sellers", "daypart_counts", "weekly_hours")
    src = os.path.join(data_root, "sf0.001")
    first = {r.report: r for r in nightly.run_nightly(spark, src, out, names=names).collect()}
    assert {r.status for r in first.values()} == {"written"}
    # A stop in the middle of a report leaves a folder without its success marker.
    os.remove(os.path.join(out, "reports", "weekly_hours", "_SUCCESS"))
    second = {r.report: r for r in nightly.run_nightly(spark, src, out, names=names).collect()}
    assert second["best_sellers"].status == "kept" and second["weekly_hours"].status == "written"
    assert second["weekly_hours"].path == first["weekly_hours"].path + "-2"
    assert {k: v.rows for k, v in second.items()} == {k: v.rows for k, v in first.items()}
    # So does a stop in the middle of the snapshot.
    os.remove(os.path.join(out, "snapshot", "order_lines.parquet", "_SUCCESS"))
    assert nightly.take_snapshot(spark, src, os.path.join(out, "snapshot")).endswith("snapshot-2")


def test_loads_leave_existing_tables_alone(spark, data_root, tmp_path):
    rota = read_table(spark, os.path.join(data_root, "sf0.001"), "rota")
    kept = str(tmp_path / "mine")
    rota.limit(1).write.parquet(kept)
    with pytest.raises(AnalysisException):
        reference_tables.retype_rota_dates(rota, kept)
    assert spark.read.parquet(kept).count() == 1


def test_snapshot_keeps_an_orders_lines_in_one_file(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(model, "LINES_OF_TASK", 1000)
    source = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, nightly.take_snapshot(spark, source, str(tmp_path / "snapshot")), "order_lines")
    files = lines.withColumn("file", F.input_file_name())
    assert files.select("file").distinct().count() > 1
    assert files.groupBy("order_id").agg(F.count_distinct("file").alias("n")).filter("n > 1").isEmpty()
    assert lines.count() == read_table(spark, source, "order_lines").select("row_id").distinct().count()
