"""Till export feed: validate raw text lines, quarantine bad ones, upsert good ones by row_id.

Raw export lines arrive as all-text columns. Validation is a set of column
expressions (no Python per row), so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cafeflow.functions.columns import stripped
from cafeflow.plans.model import LINE_COLUMNS
from cafeflow.session import checkpoint_root
from cafeflow.sources.tables import SCHEMAS, finished

FIELDS = LINE_COLUMNS
_INT = r"^-?[0-9]+$"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9]$"


def parse_feed(feed: DataFrame) -> DataFrame:
    """Trim every field, drop header and empty lines, and add typed columns and a ``reason``.

    ``reason`` is null for a valid line, else the first failed check.
    """
    trimmed = feed.select("file_name", "line_no", *[F.col(c).alias(f"raw_{c}") for c in FIELDS],
                          *[stripped(c).alias(c) for c in FIELDS])
    empty = F.lit(True)
    for c in FIELDS:
        empty = empty & F.col(c).isNull()
    body = trimmed.filter(~(F.coalesce(F.col("row_id") == "row_id", F.lit(False)) | empty))
    # The cast does not depend on the session time zone and rejects dates like 30 February.
    stamp = F.col("created_at").try_cast("timestamp_ntz")
    typed = (body
             .withColumn("row_id_t", F.when(F.col("row_id").rlike(_INT), F.col("row_id").try_cast("bigint")))
             .withColumn("created_at_t", F.when(F.col("created_at").rlike(_TS), stamp))
             .withColumn("quantity_t", F.when(F.col("quantity").rlike(_INT), F.col("quantity").try_cast("int"))))
    reason = (F.when(F.col("row_id_t").isNull(), "bad row_id")
              .when(F.col("order_id").isNull(), "missing order_id")
              .when(F.col("created_at_t").isNull(), "bad created_at")
              .when(F.col("item_id").isNull(), "missing item_id")
              .when(F.col("quantity_t").isNull(), "bad quantity"))
    return typed.withColumn("reason", reason)


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Typed order lines (with their file_name and line_no) of the lines that passed."""
    return parsed.filter(F.col("reason").isNull()).select(
        F.col("row_id_t").alias("row_id"), "order_id", F.col("created_at_t").alias("created_at"), "item_id",
        F.col("quantity_t").alias("quantity"), "cust_name", F.lower(F.col("in_or_out")).alias("in_or_out"),
        "file_name", "line_no")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that failed, with their raw fields and the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", *[F.col(f"raw_{c}").alias(c) for c in FIELDS], "reason")


def ingest_order_feed(feed: DataFrame, out_dir: str) -> DataFrame:
    """Write valid lines to ``out_dir/order_lines`` and invalid ones to ``out_dir/quarantine``.

    Returns the valid-line table as written.
    """
    spark = feed.sparkSession
    parsed = parse_feed(feed)
    valid_lines(parsed).write.parquet(os.path.join(out_dir, "order_lines"))
    quarantined_lines(parsed).write.parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "order_lines"))


# --- Order line store ---------------------------------------------------------------------------
# ``<store>/lines/load=<id>`` holds the typed lines of one load as plain Parquet, as they came.
# Loads only add lines. Each line remembers the export file and line it came from (null for the
# initial load), and readers take the latest one of each row_id. So a load may be repeated or arrive
# in any order. One that was stopped lacks Spark's _SUCCESS marker and is not read.

SOURCE = T.StructType([T.StructField("src_file", T.StringType()), T.StructField("src_line", T.IntegerType())])
STORED_SCHEMA = T.StructType([*SCHEMAS["order_lines"], *SOURCE])
MERGED_SCHEMA = "file_name string, lines long, mark decimal(38,0)"


def add_lines(lines: DataFrame, store: str) -> None:
    """Add typed lines to the store: those of ``valid_lines``, or order lines as the initial load."""
    origin = ("file_name", "line_no") if "file_name" in lines.columns else (F.lit(None), F.lit(None))
    source = [(F.col(c) if isinstance(c, str) else c).cast(f.dataType).alias(f.name) for c, f in zip(origin, SOURCE)]
    lines.select(*FIELDS, *source).write.parquet(os.path.join(store, "lines", f"load={uuid.uuid4().hex}"))


def loads(spark: SparkSession, store: str) -> list[str]:
    """Folders of the finished loads, one for each run."""
    return finished(spark, os.path.join(store, "lines", "load=*"))


def stored_lines(spark: SparkSession, store: str, of_loads: list[str] | None = None) -> DataFrame:
    """Every line ever loaded, with its source."""
    folders = loads(spark, store) if of_loads is None else of_loads
    if not folders:
        return spark.createDataFrame([], STORED_SCHEMA)
    # Loads of earlier versions lie in folders of their own for each range of row_ids.
    return spark.read.schema(STORED_SCHEMA).option("recursiveFileLookup", True).parquet(*folders)


def latest_lines(stored: DataFrame, columns=FIELDS) -> DataFrame:
    """One order line per row_id: the one from the greatest export file and line, the initial load last.

    Few lines share a row_id, so they are moved as they are; combining them
    before that would sort every line twice.
    """
    values = [c for c in columns if c != "row_id"]
    best = stored.select("row_id", *SOURCE.names, *values).repartition("row_id").groupBy("row_id").agg(F.max(F.struct("src_file", "src_line", *values)).alias("best"))
    return best.select("row_id", *[F.col(f"best.{c}").alias(c) for c in values])


def read_store(spark: SparkSession, store: str, columns=FIELDS) -> DataFrame:
    """The order line table as merged so far, or only some of its columns."""
    return latest_lines(stored_lines(spark, store), columns)


def merged_files(spark: SparkSession, store: str) -> DataFrame:
    """What was merged: per export file its lines and a sum of their hashes; the initial load has no name."""
    folders = finished(spark, os.path.join(store, "merged", "*"))
    return spark.read.schema(MERGED_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], MERGED_SCHEMA)


def _note_merged(files: DataFrame, store: str) -> None:
    files.coalesce(1).write.parquet(os.path.join(store, "merged", uuid.uuid4().hex))


def merge_order_feed(order_lines: DataFrame, feed: DataFrame, store: str) -> DataFrame:
    """Upsert the valid export lines into the store at ``store`` and return its order line table.

    An export file is merged unless one with exactly its lines was merged
    before, so lines that reach a file later are found wherever they stand in it.
    Invalid lines go to ``store/quarantine``. Files are noted as merged
    last: after a stop the next run loads them again, which changes nothing.
    """
    spark = feed.sparkSession
    known = merged_files(spark, store)
    if known.filter("file_name is null").isEmpty():
        add_lines(order_lines, store)
        _note_merged(spark.createDataFrame([(None, None, None)], MERGED_SCHEMA), store)
    mark = F.sum(F.xxhash64("line_no", *FIELDS).cast("decimal(20,0)")).cast("decimal(38,0)")
    files = feed.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), mark.alias("mark"))
    checkpoint_root(spark)
    fresh = files.join(known, ["file_name", "lines", "mark"], "left_anti").checkpoint()
    if not fresh.isEmpty():
        parsed = parse_feed(feed.join(fresh.select("file_name"), "file_name", "left_semi")).persist()
        try:
            add_lines(valid_lines(parsed), store)
            quarantined_lines(parsed).write.parquet(os.path.join(store, "quarantine", uuid.uuid4().hex))
        finally:
            parsed.unpersist()
        _note_merged(fresh, store)
    return read_store(spark, store)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Invalid export lines of all merges, each once."""
    return spark.read.parquet(*finished(spark, os.path.join(store, "quarantine", "*"))).dropDuplicates(["file_name", "line_no"])


def feed_quarantine_summary(feed: DataFrame) -> DataFrame:
    """Per export file and reason: lines that failed validation, to monitor the tills' exports."""
    bad = quarantined_lines(parse_feed(feed))
    return bad.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
