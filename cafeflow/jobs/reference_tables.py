"""Typed loads of the dimension and stock tables (menu, shifts, staff, rota, ingredients, stock, recipes)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafeflow.plans.model import rota_dates, shift_times
from cafeflow.sources.tables import REFERENCE_TABLES, SCHEMAS, read_table


def typed_table(name: str, df: DataFrame) -> DataFrame:
    """Table as stored: rota dates become DATE, shifts gain start_sec and end_sec."""
    if name == "rota":
        return rota_dates(df)
    if name == "shift":
        return shift_times(df)
    return df


def key_checks(name: str, df: DataFrame) -> DataFrame:
    """One row: rows read, distinct, null and duplicated values of the table's first column."""
    key = SCHEMAS[name].fields[0].name
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").alias("rows_read"),
        F.count(F.when(F.col(key).isNotNull(), 1)).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("n") > 1), 1)).alias("duplicate_keys"),
    ).select(F.lit(name).alias("table_name"), F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
             F.col("distinct_keys").cast("long"), F.col("null_keys").cast("long"), F.col("duplicate_keys").cast("long"))


def load_reference_tables(spark: SparkSession, source_dir: str, out_dir: str, tables=REFERENCE_TABLES) -> DataFrame:
    """Read each table with its declared schema, write it typed under ``out_dir/<name>``, report key checks."""
    reports = []
    for name in tables:
        df = read_table(spark, source_dir, name)
        typed_table(name, df).write.parquet(os.path.join(out_dir, name))
        reports.append(key_checks(name, spark.read.parquet(os.path.join(out_dir, name))))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def retype_rota_dates(rota: DataFrame, out_path: str) -> DataFrame:
    """Write the rota with ``date`` as DATE (unparseable values become null) to a new table."""
    rota_dates(rota).select("row_id", "rota_id", "date", "shift_id", "staff_id").write.parquet(out_path)
    return rota.sparkSession.read.parquet(out_path)
