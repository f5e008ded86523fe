"""Helpers shared by the corpus operators: text batches, checkpoints and connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafeflow.session import checkpoint_root

BATCH_BYTES = 8 << 20


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that a lost executor costs no earlier work."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` with underscores added until ``df`` has no such column, so that columns of any name can be kept."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def text_slices(batches, column: str = "text", max_bytes: int = BATCH_BYTES):
    """Cut record batches so that each holds about ``max_bytes`` of ``column`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


def as_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """Record batch from numpy arrays or lists in the order of ``schema``."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


def whole_groups(batches, key: str):
    """Regroup batches sorted by ``key`` so that the rows of one key always come in one table."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut)
    if held is not None and held.num_rows:
        yield held


def group_bounds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and size of each run of equal sorted keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return starts, np.diff(np.append(starts, len(keys)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph with BIGINT nodes in columns ``a`` and ``b``.

    Returns ``node`` and ``root``, the smallest node reachable; nodes without
    an edge to another node are absent. Alternates two contractions until the
    edges stand still: every node links its larger neighbours, then its
    smaller ones, to the smallest node it knows. The number of steps grows
    with the logarithm of the component size, and each step is two joins.
    """
    def contract(links: DataFrame, upward: bool) -> DataFrame:
        if upward:
            links = links.union(links.select("b", "a"))
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        joined = links.join(low, "a").withColumn("low", F.least("a", "low"))
        if upward:
            moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = joined.select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                                    F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
                                  ).select("e.a", "e.b")
        return moved.filter("a > b").distinct()

    def mark(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())

    links = saved(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = mark(links)
    while before[0]:
        links = saved(contract(contract(links, True), False))
        now = mark(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
