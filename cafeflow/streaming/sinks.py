"""Outputs of micro-batches: one finished folder for each batch, however often it is replayed."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cafeflow.sources.tables import finished


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a batch's output unless an earlier try has finished it; what a stopped try left is not read."""
    place = os.path.join(root, f"batch={batch_id}")
    if not finished(df.sparkSession, os.path.join(place, "try=*")):
        df.write.parquet(os.path.join(place, f"try={uuid.uuid4().hex}"))


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All batch outputs under ``root`` (with a ``batch`` column), optionally only batches < ``before``."""
    folders = {int(re.search(r"batch=(\d+)", f)[1]): f for f in finished(spark, os.path.join(root, "batch=*", "try=*"))}
    chosen = [f for batch, f in folders.items() if before is None or batch < before]
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    if not chosen:
        return spark.createDataFrame([], full)
    return spark.read.schema(full.add("try", T.StringType())).option("basePath", root).parquet(*chosen).drop("try")
