"""Hard negatives: rows of another label that score almost as high with an anchor as its positives.

Vectors are stored by dimension in blocks of rows. An anchor reads a block's
dimensions from its own largest to its smallest component. Whenever half of what
was left of the anchor is read, the least and greatest value of the dimensions
still unread bound what each row can score in the end, and rows that can no
longer be among the wanted ones are dropped, so the last dimensions are read
for few rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cafeflow.llm.common import as_batch, saved
from cafeflow.llm.embeddings import finite

BLOCK_ROWS = 8192
ANCHORS = 256
# Looks at the bounds before the last dimension, each when half of the anchor's unread magnitude is read.
LOOKS = 6
ANY_SCORE = (-(1 << 61), 1 << 61)


def exact_type(greatest_score: int) -> type:
    """The fastest type of number that holds all scores exactly."""
    return np.float32 if greatest_score < 1 << 24 else np.float64 if greatest_score < 1 << 53 else np.int64


def _possible(score: np.ndarray, low: float, high: float, windows: np.ndarray, k: int) -> np.ndarray:
    """Rows that may be among the ``k`` highest scores of a window if ``low`` to ``high`` is still to be added to their scores."""
    if (windows[:, 1] - windows[:, 0]).min() < high - low:  # too early to be sure of rows in every window
        return (score >= windows[:, 0].min() - high) & (score <= windows[:, 1].max() - low)
    wanted = np.zeros(len(score), bool)
    for least, most in windows:
        sure = score[(score >= least - low) & (score <= most - high)]
        if len(sure) >= k:
            least = max(least, np.partition(sure, -k)[-k] + low)
        wanted |= (score >= least - high) & (score <= most - low)
    return wanted


def vertical_scan(anchor: np.ndarray, columns: np.ndarray, least: np.ndarray, most: np.ndarray, rows: np.ndarray,
                  windows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The candidates among ``rows`` for the ``k`` highest scores in each (lowest, highest) window, and their scores.

    ``columns`` holds one row of values for each dimension, ``least`` and
    ``most`` its range. Scores are inner products with ``anchor``.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    read = np.cumsum(np.abs(anchor[order]).astype(float))
    cuts = np.unique([*(1 + np.searchsorted(read, read[-1] * (1 - 0.5 ** np.arange(1, LOOKS + 1)))).tolist(), len(order)])
    ends = np.stack([anchor * least, anchor * most])[:, order]
    rest_low, rest_high = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
    score = np.zeros(len(rows), columns.dtype)
    for at, done in zip([0, *cuts], cuts):
        part, most_rows = order[at:done], 4 * len(rows) > columns.shape[1]
        score = score + ((anchor[part] @ columns[part])[rows] if most_rows else anchor[part] @ columns[part[:, None], rows])
        keep = _possible(score, rest_low[done], rest_high[done], windows, k)
        rows, score = rows[keep], score[keep]
    return rows, score.astype(np.int64)


class VerticalStore:
    """Integer vectors (``vec_id``, ``label``, ``vector``) as blocks of columns."""

    def __init__(self, rows: DataFrame):
        self.count = -(-rows.count() // BLOCK_ROWS) or 1
        schema = pa.schema([("size", pa.int32()), ("block", pa.int64()), ("ids", pa.binary()), ("labels", pa.binary()), ("columns", pa.binary())])

        def build(table: pa.Table) -> pa.Table:
            values = np.array(table.column("vector").to_pylist(), "<i8").T
            return pa.Table.from_batches([as_batch(schema, table.column("size").to_pylist()[:1], table.column("block").to_pylist()[:1],
                                                   [table.column("vec_id").to_numpy().astype("<i8").tobytes()],
                                                   [table.column("label").to_numpy().astype("<i8").tobytes()], [values.tobytes()])])

        self.blocks = saved(rows.select(F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(self.count)).alias("block"), "vec_id", "label", "vector")
                            .groupBy("size", "block").applyInArrow(build, "size int, block long, ids binary, labels binary, columns binary"))

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best rows in each window of every anchor, of its own label or of all others.

        ``anchors`` has ``vec_id``, ``label``, ``vector`` and ``windows`` (an array of
        ``name``, ``least``, ``most``). Returns ``anchor_id``, ``name``, ``rank``, ``vec_id`` and
        ``score``; higher scores come first, ties go to the smaller vec_id.
        """
        schema = pa.schema([(c, pa.int64()) for c in ("anchor_id", "name", "vec_id", "score")])

        def scan(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    ids, labels = (np.frombuffer(row[c], "<i8") for c in ("ids", "labels"))
                    columns = np.frombuffer(row["columns"], "<i8").reshape(-1, len(ids))
                    top = max(int(np.abs(columns).max(initial=0)), max(max(map(abs, a["vector"]), default=0) for a in row["anchors"]))
                    columns = columns.astype(exact_type(top * top * len(columns)))
                    least, most, out = columns.min(axis=1), columns.max(axis=1), []
                    for anchor in row["anchors"]:
                        windows = np.array([(w["least"], w["most"]) for w in anchor["windows"]], np.int64)
                        rows = np.flatnonzero(((labels == anchor["label"]) == same_label) & (ids != anchor["vec_id"]))
                        rows, score = vertical_scan(np.array(anchor["vector"], columns.dtype), columns, least, most, rows, windows, k)
                        best = np.lexsort((ids[rows], -score))
                        rows, score = rows[best], score[best]
                        for w, (low, high) in zip(anchor["windows"], windows):
                            inside = np.flatnonzero((score >= low) & (score <= high))[:k]
                            out.append((np.full(len(inside), anchor["vec_id"]), np.full(len(inside), w["name"]), ids[rows[inside]], score[inside]))
                    yield as_batch(schema, *(np.concatenate(c) for c in zip(*out)))

        parts = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        packs = -(-anchors.count() // ANCHORS) or 1
        asked = (anchors.groupBy(F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(packs)).alias("pack"))
                 .agg(F.collect_list(F.struct("vec_id", "label", "vector", "windows")).alias("anchors"))
                 .select("size", "anchors", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(self.count - 1).cast("long"))).alias("block")))
        # A block is little data but much work, so partitions are not merged by their size.
        met = self.blocks.repartition(parts, "size", "block").join(asked.repartition(parts, "size", "block"), ["size", "block"])
        found = met.select("ids", "labels", "columns", "anchors").mapInArrow(scan, "anchor_id long, name long, vec_id long, score long")
        best = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _window(name: Column, least: Column, most: Column) -> Column:
    return F.struct(name.cast("long").alias("name"), least.cast("long").alias("least"), most.cast("long").alias("most"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50,
                   high_percent: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives of every row of ``vectors`` (``vec_id``, ``embedding``, ``label``) that meets ``is_anchor``.

    Components become floor(scale * x); a score is the integer inner product with
    the anchor. An anchor's positives are its ``positives`` best other rows of
    the same label. For each of them the ``negatives`` best rows of other labels
    are returned whose score lies between ``low_percent`` and ``high_percent`` of the
    positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Ties go to the smaller vec_id. Rows
    without vec_id or label, and vectors that are null, empty or hold null or
    non-finite components, take no part. Vectors are compared with those of
    their own length, repeated rows count once, further columns are ignored.
    Scores must fit in 61 bits.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding"))
    whole = saved(usable.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector")).distinct())
    store, anchors = VerticalStore(whole), whole.filter(is_anchor)
    any_score = F.array(_window(F.lit(0), *map(F.lit, ANY_SCORE)))
    near = saved(store.search(anchors.withColumn("windows", any_score), positives, True)
                 .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # Whole numbers between the two percentages of a score; none for a negative one.
    score = F.col("positive_score")
    window = _window(score, F.call_function("div", score * low_percent + 99, F.lit(100)), F.call_function("div", score * high_percent, F.lit(100)))
    windows = near.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(window).alias("windows"))
    found = store.search(anchors.join(windows, "vec_id"), negatives, False)
    return near.join(found.withColumnRenamed("name", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
