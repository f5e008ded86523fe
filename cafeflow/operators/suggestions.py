"""Menu items that customers have not tried yet but are likely to buy.

What is learned is one number for each pair of menu items: how much more often
customers of the one buy the other than customers in general do. Its size is
that of the menu squared, whatever the number of customers; learning and
scoring both pass over the customers once, in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafeflow.operators.customer_models import materialize
from cafeflow.plans.model import one_per_key

# Lines of an average customer that are added to each item's buyers, so that a few buyers teach little.
PRIOR_LINES = 20.0
# Weight of a customer's own taste against what sells well; above 1, as the average over
# their items understates what these have in common.
TASTE = 2.0
# Numbers that one block of customers times the menu may hold in a task.
BLOCK_CELLS = 4_000_000


def purchase_counts(order_lines: DataFrame, menu_items: DataFrame, before=None) -> DataFrame:
    """Per named customer: the menu items they bought, with the number of lines (``bought``)."""
    lines = order_lines.filter(F.col("cust_name").isNotNull())
    if before is not None:
        lines = lines.filter(F.col("created_at") < F.lit(str(before)).cast("timestamp_ntz"))
    per_item = (one_per_key(lines.select("row_id", "cust_name", "item_id").join(menu_items.select("item_id"), "item_id", "left_semi"))
                .groupBy("cust_name", "item_id").agg(F.count(F.lit(1)).alias("lines")))
    return per_item.groupBy("cust_name").agg(F.collect_list(F.struct("item_id", "lines")).alias("bought"))


def _blocks(pdf: pd.DataFrame, place: dict[str, int]):
    """The customers of a batch as dense rows of line counts, in blocks of bounded size."""
    rows = max(1, BLOCK_CELLS // max(1, len(place)))
    for start in range(0, len(pdf), rows):
        part = pdf.iloc[start:start + rows]
        counts = np.zeros((len(part), len(place)))
        for i, bought in enumerate(part["bought"]):
            for b in bought:
                counts[i, place[b["item_id"]]] = b["lines"]
        yield part["cust_name"].to_numpy(), counts


def taste_weights(customers: DataFrame, items: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Log share of each item in all lines, and log lift of each item (column) among the buyers of another (row)."""
    place = {item: i for i, item in enumerate(items)}

    def together(batches):
        total = np.zeros((len(items), len(items)))
        for pdf in batches:
            for _, counts in _blocks(pdf, place):
                total += counts.T @ (counts / counts.sum(axis=1, keepdims=True))
        a, b = np.nonzero(total)
        yield pd.DataFrame({"a": a, "b": b, "weight": total[a, b]})

    # At most one row for each pair of menu items reaches the driver.
    pairs = customers.mapInPandas(together, "a int, b int, weight double").groupBy("a", "b").agg(F.sum("weight").alias("weight")).toPandas()
    weight = np.zeros((len(items), len(items)))
    weight[pairs["a"], pairs["b"]] = pairs["weight"]
    lines = weight.sum(axis=1)
    share = (lines + 0.5) / (lines + 0.5).sum()
    likely = (weight + PRIOR_LINES * share) / (lines[:, None] + PRIOR_LINES)
    return np.log(share), np.log(likely / share)


def customer_item_suggestions(order_lines: DataFrame, menu_items: DataFrame, n: int = 5, before=None) -> DataFrame:
    """For each named customer the ``n`` menu items they never bought that they are likeliest to buy, best first.

    With ``before``, only lines sold earlier than that date are used. Customers
    with fewer than ``n`` untried items get all of them. Equal scores go by item id.
    """
    items = sorted(r[0] for r in menu_items.select("item_id").distinct().collect())  # the menu, not its sales
    place = {item: i for i, item in enumerate(items)}
    customers = materialize(purchase_counts(order_lines, menu_items, before))
    share, lift = taste_weights(customers, items)

    def suggest(batches):
        for pdf in batches:
            for names, counts in _blocks(pdf, place):
                score = share + TASTE * (counts / counts.sum(axis=1, keepdims=True)) @ lift
                # Sums may differ in their last digits between runs; rounding keeps ties ties.
                score = np.where(counts > 0, -np.inf, np.round(score, 9))
                best = np.argsort(-score, axis=1, kind="stable")[:, :n]
                customer, rank = np.nonzero(np.isfinite(np.take_along_axis(score, best, axis=1)))
                yield pd.DataFrame({"cust_name": names[customer], "rank": rank + 1, "item_id": [items[i] for i in best[customer, rank]]})

    return customers.mapInPandas(suggest, "cust_name string, rank int, item_id string")
