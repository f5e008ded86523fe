"""CSV exports of the café tables: header line, double quotes, empty field = null.

Columns are read as text with the table's column names, then cast to the
declared types, so a value that does not parse fails the job (Spark's ANSI
casts) instead of silently becoming null. Till timestamps are written
``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cafeflow.sources.tables import SCHEMAS


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table's CSV export (file or folder) and type it with the declared schema."""
    schema = SCHEMAS[name]
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.schema(text).option("header", True).option("quote", '"').option("escape", '"')
           .option("mode", "FAILFAST").csv(path))
    cols = []
    for f in schema.fields:
        c = F.trim(F.col(f.name)) if not isinstance(f.dataType, T.StringType) else F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss")).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def csv_to_parquet(spark: SparkSession, path: str, name: str, out_path: str) -> DataFrame:
    """Convert a CSV export to a new typed Parquet table (columnar, for the analyses)."""
    read_csv_table(spark, path, name).write.parquet(out_path)
    return spark.read.parquet(out_path)
