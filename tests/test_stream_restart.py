"""Streams stopped and restarted from their checkpoint give the result of one uninterrupted run."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cafeflow.operators import reference_sql
from cafeflow.sources.tables import Tables
from cafeflow.streaming import jobs, quiet
from cafeflow.streaming.quiet import STRETCHES
from cafeflow.streaming.sinks import read_batches, write_batch
from tests.conftest import as_bag, duck


def landed_files(spark, folder, root):
    """Order lines as six files of rising row_ids, to land in that order."""
    place = os.path.join(root, "full")
    Tables(spark, folder).order_lines.repartitionByRange(6, "row_id").sortWithinPartitions("row_id").write.parquet(place)
    files = sorted(glob.glob(os.path.join(place, "*.parquet")))
    for second, file in enumerate(files, 1_000_000):
        os.utime(file, (second, second))
    return files


@pytest.mark.parametrize("name", ["stream_hourly_revenue", "stream_daypart_counts", "stream_late_lines", "stream_customer_visits",
                                  "stream_stock_depletion"])
def test_streams_survive_a_restart(spark, data_root, tmp_path, name):
    folder, landing, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "landing"), str(tmp_path / "out")
    files, t = landed_files(spark, folder, str(tmp_path)), Tables(spark, folder)
    run = {"stream_hourly_revenue": lambda: jobs.run_hourly_revenue(spark, landing, t.menu_items, out, max_files_per_batch=2),
           "stream_daypart_counts": lambda: jobs.run_daypart_counts(spark, landing, out, max_files_per_batch=2),
           "stream_late_lines": lambda: jobs.run_late_lines(spark, landing, out, max_files_per_batch=2),
           "stream_customer_visits": lambda: jobs.run_customer_visits(spark, landing, out, max_files_per_batch=2),
           "stream_stock_depletion": lambda: jobs.run_stock_depletion(spark, landing, t.menu_items, t.recipe, t.ingredients, t.inventory, out,
                                                                      max_files_per_batch=2)}[name]
    os.makedirs(landing)
    for part in (files[:3], files[3:]):
        for f in part:
            shutil.copy2(f, landing)  # with its time, which keeps the files in order
        result = run()
    assert as_bag(result.collect()) == as_bag(duck(folder).execute(reference_sql(name)).fetchall())
    if name == "stream_stock_depletion":  # one alert for each ingredient that ran out
        alerts = [r.ing_id for r in spark.read.parquet(os.path.join(out, "alerts")).collect()]
        assert sorted(alerts) == sorted(r.ing_id for r in result.collect() if r.depleted_on is not None)


def test_quiet_shifts_are_alerted_and_corrected_across_a_restart(spark, data_root, tmp_path):
    folder, landing, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "landing"), str(tmp_path / "out")
    files, t = landed_files(spark, folder, str(tmp_path)), Tables(spark, folder)
    os.makedirs(landing)
    for part in (files[1:4], [files[0], *files[4:]]):  # the first lines come late
        for f in part:
            shutil.copy2(f, landing)
        result = quiet.run_quiet_shifts(spark, landing, t.rota, t.shift, out, max_files_per_batch=2)
    want = as_bag(duck(folder).execute(reference_sql("stream_quiet_shifts")).fetchall())
    assert as_bag(result.collect()) == want
    alerts = read_batches(spark, os.path.join(out, "alerts"), T.StructType([*STRETCHES, T.StructField("change", T.StringType())])).drop("batch")
    standing = alerts.groupBy(*result.columns).agg(F.sum(F.when(F.col("change") == "raised", 1).otherwise(-1)).alias("n"))
    assert standing.filter("n not in (0, 1)").isEmpty() and as_bag(standing.filter("n = 1").drop("n").collect()) == want
    assert not alerts.filter("change = 'withdrawn'").isEmpty()


def test_a_replayed_batch_counts_once_and_a_stopped_try_not_at_all(spark, tmp_path):
    rows, root = spark.createDataFrame([(1,), (2,)], "n long"), str(tmp_path / "out")
    stopped = os.path.join(root, "batch=0", "try=stopped")
    rows.write.parquet(stopped)
    os.unlink(os.path.join(stopped, "_SUCCESS"))
    for _ in range(2):
        write_batch(rows, root, 0)
    write_batch(rows, root, 1)
    assert read_batches(spark, root, rows.schema).count() == 4 and read_batches(spark, root, rows.schema, before=1).count() == 2
