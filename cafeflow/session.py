"""Spark session settings shared by the command line, tests and benchmarks."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that matter for the plans built in this library: adaptive execution
# re-plans joins and coalesces/splits shuffle partitions from runtime sizes, and
# its skew-join handling splits hot keys (one item holds ~10% of all lines).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Only for single-machine sessions: few shuffle partitions. On a cluster keep
# the cluster's setting (sized so a partition is ~128-256 MB at the largest
# input) and let adaptive execution coalesce small stages.
LOCAL_CONF = {"spark.sql.shuffle.partitions": "8"}


def build_session(master: str = "local[8]", app_name: str = "cafeflow", conf: dict | None = None) -> SparkSession:
    """Return a session configured for this library's jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    local = LOCAL_CONF if master.startswith("local") else {}
    for key, value in {**DEFAULT_CONF, **local, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one (or a checkpoint
    directory already set on the context). Only when neither exists (local runs)
    is a fresh temporary folder created and set as the context's checkpoint
    directory, so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cafeflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root
