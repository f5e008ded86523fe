"""Table schemas and readers.

Each table is one Parquet dataset named after the table inside a folder
(``<folder>/<name>.parquet``). Schemas are declared, never inferred, so a
drifting export fails loudly instead of changing types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

SCHEMAS: dict[str, T.StructType] = {
    "order_lines": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("cust_name", T.StringType()),
        T.StructField("in_or_out", T.StringType()),
    ]),
    "order_feed": T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in
           ("row_id", "order_id", "created_at", "item_id", "quantity", "cust_name", "in_or_out")]
    ),
    "menu_items": T.StructType([
        T.StructField("item_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_cat", T.StringType()),
        T.StructField("item_size", T.StringType()),
        T.StructField("item_price", MONEY),
    ]),
    "shift": T.StructType([
        T.StructField("shift_id", T.StringType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
    ]),
    "staff": T.StructType([
        T.StructField("staff_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("sal_per_hour", MONEY),
    ]),
    "rota": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("rota_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("shift_id", T.StringType()),
        T.StructField("staff_id", T.StringType()),
    ]),
    "ingredients": T.StructType([
        T.StructField("ing_id", T.StringType()),
        T.StructField("ing_name", T.StringType()),
        T.StructField("ing_weight", T.IntegerType()),
        T.StructField("ing_meas", T.StringType()),
        T.StructField("ing_price", MONEY),
    ]),
    "inventory": T.StructType([
        T.StructField("inv_id", T.StringType()),
        T.StructField("ing_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]),
    "recipe": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("recipe_id", T.StringType()),
        T.StructField("ing_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
    ]),
}

REFERENCE_TABLES = ("menu_items", "shift", "staff", "rota", "ingredients", "inventory", "recipe")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and that Spark has finished writing, in order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern, "_SUCCESS")
    marks = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(m.getPath().getParent().toString() for m in marks)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


# Column metadata that says no value occurs twice.
UNIQUE = "unique"


class Tables:
    """Lazy accessors for the tables of one folder: ``Tables(spark, f).order_lines``.

    ``distinct_lines`` states that the folder holds each order line once, which
    saves every report the shuffle that drops copies.
    """

    def __init__(self, spark: SparkSession, folder: str, distinct_lines: bool = False):
        self.spark = spark
        self.folder = folder
        self.distinct_lines = distinct_lines
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            table = read_table(self.spark, self.folder, name)
            self._cache[name] = table.withMetadata("row_id", {UNIQUE: True}) if name == "order_lines" and self.distinct_lines else table
        return self._cache[name]
