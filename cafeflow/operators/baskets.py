"""Basket analysis: item chains (pairs and triples), frequent item sets and association rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cafeflow.functions.columns import attach_scalars
from cafeflow.plans.model import dealt_by_order, one_per_key
from cafeflow.session import checkpoint_root


def _from(xs: str, place: Column) -> Column:
    """The elements of array ``xs`` from position ``place`` on, counted from 0."""
    return F.slice(xs, place + 1, F.size(xs))


def item_chains(order_lines: DataFrame, menu_items: DataFrame, lengths=(2, 3)) -> DataFrame:
    """Frequency of pairs and triples of items bought in one order, labelled by names in item_id order.

    Each order is gathered once (its items are bounded by the order's size). An
    item meets the items behind it one row at a time, and each pair those behind
    the pair. Until the chains are summed, an item is its place on the menu.
    """
    # One row for each menu item, so the window holds no more than the menu.
    menu = menu_items.select("item_id", "item_name", F.dense_rank().over(Window.orderBy("item_id", "item_name")).alias("item"))
    lines = one_per_key(order_lines.select("row_id", "order_id", "item_id").join(menu.select("item_id", "item"), "item_id"))
    # With an order's lines in one task, neither step below moves them again.
    orders = (lines.repartition("order_id").groupBy("order_id", "item").agg(F.count(F.lit(1)).alias("m"))
              .groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct("item", "m"))).alias("xs")).filter(F.size("xs") > 1))
    firsts = orders.select("xs", F.posexplode("xs").alias("i", "a")).select("a", _from("xs", F.col("i") + 1).alias("xs"))
    pairs = firsts.select("a", "xs", F.posexplode("xs").alias("i", "b")).select(
        F.col("a.item").alias("a"), F.col("b.item").alias("b"), (F.col("a.m") * F.col("b.m")).alias("m"), _from("xs", F.col("i")).alias("xs"))
    # In the place of a third item, the second one itself comes first: that row is the pair.
    chains = pairs.select("a", "b", "m", F.posexplode("xs").alias("j", "c")).select(
        "a", "b", F.when(F.col("j") == 0, 0).otherwise(F.col("c.item")).alias("c"),
        F.when(F.col("j") == 0, F.col("m")).otherwise(F.col("m") * F.col("c.m")).alias("m"))
    sums = (chains.withColumn("chain_length", F.when(F.col("c") == 0, 2).otherwise(3)).filter(F.col("chain_length").isin(*lengths))
            .groupBy("a", "b", "c", "chain_length").agg(F.sum("m").alias("m")))
    names = menu.agg(F.array_sort(F.collect_set(F.struct("item", "item_name"))).alias("names"))
    a, b, c = (F.get("names", F.col(x) - 1)["item_name"] for x in "abc")
    label = F.concat(a, F.lit("->"), b, F.when(F.col("c") == 0, "").otherwise(F.concat(F.lit("->"), c)))
    return (attach_scalars(sums, names).groupBy(label.alias("item_chain"), "chain_length").agg(F.sum("m").alias("frequency"))
            .select("item_chain", "frequency", "chain_length"))


def _baskets(order_lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    lines = dealt_by_order(order_lines.select("order_id", "item_id")).join(menu_items.select("item_id"), "item_id", "left_semi")
    return lines.groupBy("order_id").agg(F.collect_set("item_id").alias("items"))


def _checkpointed_baskets(order_lines, menu_items) -> DataFrame:
    """Baskets written to the reliable checkpoint folder: every size of item set is counted from them."""
    checkpoint_root(order_lines.sparkSession)
    return _baskets(order_lines, menu_items).checkpoint(eager=True)


def _set_counts(sets: DataFrame) -> DataFrame:
    return sets.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))


def frequent_itemsets(order_lines: DataFrame, menu_items: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Item sets contained in at least ``min_support`` of baskets.

    Sets are counted size by size. Within each basket, a set found frequent grows
    by the items behind its last one, so every frequent set is reached through
    its own beginning. Counts combine before they move: what a task reads grows
    with the sets counted, not with the baskets.
    """
    baskets = _checkpointed_baskets(order_lines, menu_items)
    total = baskets.count()
    behind = F.slice("rest", F.col("i") + 2, F.size("rest"))
    # Of each basket, the sets of one size and the items behind each.
    sets = baskets.select(F.array().cast("array<string>").alias("items"), F.array_sort("items").alias("rest"))
    sizes = []
    while not sizes or not sizes[-1].isEmpty():
        if sizes:
            # Few, as each lies in a good share of the baskets.
            sets = sets.join(F.broadcast(sizes[-1].select("items")), "items", "left_semi")
        sets = (sets.select("items", "rest", F.posexplode("rest").alias("i", "item"))
                .select(F.concat("items", F.array("item")).alias("items"), behind.alias("rest")))
        sizes.append(_set_counts(sets).filter(F.col("orders") >= min_support * total).checkpoint(eager=True))
    return reduce(DataFrame.unionByName, sizes).withColumn("support", F.col("orders") / F.lit(total))


def association_rules(order_lines: DataFrame, menu_items: DataFrame, min_support: float = 0.005,
                      min_confidence: float = 0.2) -> DataFrame:
    """Rules X -> y over frequent item sets with confidence and lift."""
    found = frequent_itemsets(order_lines, menu_items, min_support)
    rules = (found.filter(F.size("items") > 1).select("items", "orders", "support", F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_remove("items", F.col("consequent"))))
    # Every part of a frequent set is frequent too.
    given = found.select(F.col("items").alias("antecedent"), F.col("orders").alias("_given"))
    alone = found.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("support").alias("_alone"))
    return (rules.join(given, "antecedent").join(alone, "consequent")
            .withColumn("confidence", F.col("orders") / F.col("_given")).filter(F.col("confidence") >= min_confidence)
            .select("antecedent", "consequent", "support", "confidence", (F.col("confidence") / F.col("_alone")).alias("lift")))
