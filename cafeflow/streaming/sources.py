"""Streaming readers for landed till files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafeflow.sources.tables import SCHEMAS


def _landed(spark: SparkSession, landing: str, name: str, max_files_per_batch: int) -> DataFrame:
    # As a pattern the path may name a folder of files or a single one.
    path = f"{landing[:-1]}[{landing[-1]}]"
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_batch).parquet(path)


def order_line_stream(spark: SparkSession, landing: str, max_files_per_batch: int) -> DataFrame:
    """Order line files (Parquet, order line schema) landing in ``landing``, oldest first."""
    return _landed(spark, landing, "order_lines", max_files_per_batch)


def distinct_line_stream(spark: SparkSession, landing: str, max_files_per_batch: int, *columns) -> DataFrame:
    """Order lines with a time, each row_id once, however late it comes.

    Spark keeps the row_ids as state. There is no watermark, since one would
    drop late lines; copies of a line share its time. Lines are shuffled by
    row_id, with all their columns unless ``columns`` says what is needed.
    """
    lines = order_line_stream(spark, landing, max_files_per_batch).filter(F.col("created_at").isNotNull())
    return (lines.select("row_id", *columns) if columns else lines).dropDuplicates(["row_id"])


def feed_stream(spark: SparkSession, landing: str, max_files_per_batch: int) -> DataFrame:
    """Raw till export lines (all text) landing in ``landing``."""
    return _landed(spark, landing, "order_feed", max_files_per_batch)
