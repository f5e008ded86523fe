"""Ranking over a whole relation without funnelling it through one task.

``Window.orderBy`` with no partition key sorts every row in a single task. The
helper below ranks the distinct values instead, spread over equal-depth
buckets: bucket boundaries come from a one-row ``percentile_approx`` aggregate,
each bucket is ranked by its own window partition, and bucket offsets come from
a per-bucket total (at most ``buckets + 1`` rows). Values equal as doubles
always land in the same bucket, so ranks are exact.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cafeflow.functions.columns import attach_scalars
from cafeflow.session import checkpoint_root


def global_rank(df: DataFrame, value: str, out: str, *, dense: bool = False, descending: bool = True,
                nulls_first: bool = False, buckets: int = 64) -> DataFrame:
    """Add ``out``: the rank of ``value`` over all rows of ``df``.

    ``dense=False`` gives SQL ``RANK`` (1 + rows strictly ahead), ``dense=True``
    gives ``DENSE_RANK``. Null values rank first or last as requested.
    """
    # The input is read several times below (bounds, buckets, totals, join back);
    # write it once to the reliable checkpoint folder so its lineage runs once.
    checkpoint_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    key = F.col(value).cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.filter(F.col(value).isNotNull()).agg(
        F.percentile_approx(key, probs, 10000).alias("_bounds"))
    # Bucket index grows with the value; it is mirrored for descending ranks.
    up = F.size(F.filter(F.col("_bounds"), lambda b: b < key))
    idx = (F.lit(buckets) - up) if descending else up
    null_bucket = F.lit(-1) if nulls_first else F.lit(buckets + 1)
    bucketed = (attach_scalars(counts, bounds)
                .withColumn("_bucket", F.when(F.col(value).isNull(), null_bucket).otherwise(F.coalesce(idx, F.lit(0))))
                .drop("_bounds"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    within = Window.partitionBy("_bucket").orderBy(order)
    if dense:
        bucketed = bucketed.withColumn("_local", F.row_number().over(within))
        size = F.count(F.lit(1))
    else:
        ahead = F.sum("_rows").over(within.rowsBetween(Window.unboundedPreceding, -1))
        bucketed = bucketed.withColumn("_local", F.coalesce(ahead, F.lit(0)) + 1)
        size = F.sum("_rows")
    totals = bucketed.groupBy("_bucket").agg(size.alias("_size"))
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_bucket", "_offset")
    ranked = (bucketed.join(F.broadcast(offsets), "_bucket")
              .select(F.col(value).alias("_value"), (F.col("_offset") + F.col("_local")).cast("int").alias(out)))
    return (df.join(ranked, df[value].eqNullSafe(ranked["_value"]), "inner").drop("_value"))


# Rows that one task sorts to find the values before each.
ROWS_OF_TASK = 500_000


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` over rows with a smaller ``order_col``, a whole number (null if none).

    A running maximum inside each equal-depth bucket of ``order_col`` plus the
    maximum of all earlier buckets. Rows move once, to their bucket. More rows
    make more buckets and tasks, not larger ones.
    """
    tasks = 1 + df.count() // ROWS_OF_TASK
    # Several buckets for each task, so that hashing deals them out evenly.
    buckets = buckets or 16 * tasks
    keyed = df.withColumn("_key", F.coalesce(F.col(order_col).cast("double"), F.lit(-math.inf)))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = keyed.agg(F.percentile_approx("_key", probs, max(10000, 2 * buckets))).first()[0] or []
    # Bucketizer searches by halves, so many buckets cost little. It needs a bound, so 0 is always one.
    search = Bucketizer(splits=[-math.inf, *sorted({0.0, *bounds} - {-math.inf}), math.inf], inputCol="_key", outputCol="_bucket")
    bucketed = search.transform(keyed).withColumn("_bucket", F.col("_bucket").cast("int")).drop("_key")
    # A range, since rows sharing an order value are not "before" one another.
    before = Window.partitionBy("_bucket").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    tops = bucketed.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    earlier = tops.withColumn("_earlier", F.max("_bmax").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).select("_bucket", "_earlier")
    return (bucketed.repartition(tasks, "_bucket").withColumn("_local", F.max(value_col).over(before)).join(F.broadcast(earlier), "_bucket")
            .select(*df.columns, F.greatest("_local", "_earlier").alias(out)))
