"""Menu items that customers buy one after another."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafeflow.functions.columns import attach_scalars
from cafeflow.session import checkpoint_root

# Sequences of single customers that are counted at a time in one task.
COUNTED = 4_000_000


def _histories(order_lines: DataFrame, items: list[str]) -> DataFrame:
    """Per customer, what decides which items follow which: ``item`` (number), ``first`` and ``last`` purchase in each stretch of time.

    The first purchases of a customer's items cut time into stretches, at most
    one for each item. Only the first purchase of an item in a stretch can be the
    next one after another item's first, so a history is bounded by the menu,
    not by the lines.
    """
    number = F.map_from_arrays(F.lit(items), F.lit(list(range(len(items)))))
    bought = (order_lines.filter(F.col("cust_name").isNotNull() & F.col("created_at").isNotNull() & F.col("item_id").isin(items))
              .select("cust_name", number[F.col("item_id")].alias("item"), "created_at"))
    begins = (bought.groupBy("cust_name", "item").agg(F.min("created_at").alias("begin"))
              .groupBy("cust_name").agg(F.collect_set("begin").alias("begins")))
    stretch = F.size(F.filter("begins", lambda b: b < F.col("created_at")))
    return (bought.join(begins, "cust_name").groupBy("cust_name", "item", stretch.alias("stretch"))
            .agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"))
            .groupBy("cust_name").agg(F.sort_array(F.collect_list(F.struct("item", "first", "last"))).alias("history")))


def followed(item: np.ndarray, first: np.ndarray, last: np.ndarray, size: int, frequent: np.ndarray | None) -> np.ndarray:
    """Sequences in one history (sorted by item), as numbers whose digits in base ``size`` are items: pairs, or triples of frequent pairs."""
    items, starts = np.unique(item, return_index=True)
    first_of, last_of = first[starts], np.maximum.reduceat(last, starts)
    codes = items[:, None] * size + items
    if frequent is None:
        return codes[first_of[:, None] < last_of]
    never = np.iinfo(np.int64).max
    following = np.minimum.reduceat(np.where(first > first_of[:, None], first, never), starts, axis=1)
    pairs = frequent[np.ix_(items, items)]
    a, b = np.nonzero(pairs & (following < last_of.max()))
    return (codes[a, b][:, None] * size + items)[(following[a, b][:, None] < last_of) & pairs[b] & pairs[a]]


def _counts(histories: DataFrame, size: int, frequent: np.ndarray | None = None) -> DataFrame:
    """Number of customers (``customers``) that follow each sequence of item numbers (``items``)."""
    length = 2 if frequent is None else 3

    def count(batches):
        def totals(found):
            codes, n = np.unique(np.concatenate(found), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n.astype(np.int64))], names=["code", "n"])

        found, held = [], 0
        for batch in batches:
            histories = batch.column("history")
            rows, ends = histories.flatten(), np.cumsum(histories.value_lengths().to_numpy())
            item, first, last = (rows.field(i).cast(pa.int64()).to_numpy() for i in range(3))
            for lo, hi in zip([0, *ends[:-1]], ends):
                codes = followed(item[lo:hi], first[lo:hi], last[lo:hi], size, frequent)
                found.append(codes)
                held += len(codes)
                if held > COUNTED:
                    yield totals(found)
                    found, held = [], 0
        if found:
            yield totals(found)

    digits = [F.floor(F.col("code") / size ** i) % size for i in range(length - 1, -1, -1)]
    return (histories.select("history").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("customers"))
            .select(F.array(*[d.cast("int") for d in digits]).alias("items"), "customers"))


def item_sequences(order_lines: DataFrame, menu_items: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Sequences of two or three items that at least ``min_support`` of all named customers follow.

    A customer follows (a, b) if their first a comes before their last b, and
    (a, b, c) if the next b after their first a comes before their last c.
    Triples are only counted where all their pairs are frequent. The menu and
    its frequent pairs are small and known to every task; customers are never
    brought together. Repeated lines change nothing.
    """
    spark = order_lines.sparkSession
    checkpoint_root(spark)
    names = sorted(r.item_id for r in menu_items.select("item_id").distinct().collect() if r.item_id is not None)
    if not names:
        return spark.createDataFrame([], "items array<string>, customers long, support double")
    histories = _histories(order_lines, names).checkpoint()
    total = histories.agg(F.count(F.lit(1)).alias("_all"))

    def often(counts: DataFrame) -> DataFrame:
        return attach_scalars(counts, total).filter(F.col("customers") >= min_support * F.col("_all"))

    pairs = often(_counts(histories, len(names))).checkpoint()
    frequent = np.zeros((len(names), len(names)), bool)
    for row in pairs.collect():  # at most the square of the menu
        frequent[tuple(row["items"])] = True
    triples = often(_counts(histories, len(names), frequent))
    named = F.transform("items", lambda i: F.lit(names)[i])
    return pairs.union(triples).select(named.alias("items"), "customers", (F.col("customers") / F.col("_all")).alias("support"))
