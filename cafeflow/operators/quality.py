"""Data quality checks: orphan keys, never-sold items, repeated exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafeflow.plans.model import LINE_COLUMNS, distinct_lines


def orphan_order_items(order_lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Order-line item ids that match no menu item exactly, with line counts and first/last sale.

    Lines of known items are dropped first, so only the few others are made distinct.
    """
    unknown = order_lines.join(menu_items.select("item_id"), "item_id", "left_anti")
    return distinct_lines(unknown).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))


def orphan_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-null values of ``child_key`` that no ``parent_key`` equals, with their row counts.

    The child side is counted per key first (combined map-side), so the
    anti-join only sees one row per distinct key.
    """
    counts = child.groupBy(F.col(child_key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    known = parent.select(F.col(parent_key).alias("key_value"))
    return counts.join(known, "key_value", "left_anti").filter(F.col("key_value").isNotNull())


def _orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str, kind: str, count_name: str) -> DataFrame:
    return orphan_keys(child, key, parent, parent_key).select(
        F.lit(kind).alias("key_kind"), "key_value", F.col("rows").alias(count_name))


def orphan_rota_keys(rota: DataFrame, staff: DataFrame, shift: DataFrame) -> DataFrame:
    """Rota staff and shift ids missing from the staff and shift tables."""
    return (_orphans(rota, "staff_id", staff, "staff_id", "staff_id", "rota_rows")
            .unionByName(_orphans(rota, "shift_id", shift, "shift_id", "shift_id", "rota_rows")))


def orphan_recipe_keys(recipe: DataFrame, menu_items: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Recipe skus not on the menu and recipe ingredient ids not in the ingredient table."""
    return (_orphans(recipe, "recipe_id", menu_items, "sku", "recipe_id", "recipe_rows")
            .unionByName(_orphans(recipe, "ing_id", ingredients, "ing_id", "ing_id", "recipe_rows")))


def orphan_inventory_ingredients(inventory: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Stock records naming an unknown ingredient, per ingredient id."""
    per = inventory.groupBy("ing_id").agg(F.count(F.lit(1)).alias("records"), F.sum("quantity").alias("quantity"))
    return per.join(ingredients.select("ing_id"), "ing_id", "left_anti")


def menu_items_never_sold(menu_items: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Menu items that no order line names (the line side is reduced to distinct ids first)."""
    sold = order_lines.select("item_id").distinct()
    return (menu_items.join(sold, "item_id", "left_anti")
            .select("item_id", "item_name", "item_cat", "item_size", "item_price"))


def order_line_duplicates(order_lines: DataFrame) -> DataFrame:
    """Row ids exported more than once, and whether all copies agree in every column."""
    cols = [c for c in LINE_COLUMNS if c != "row_id"]
    aggs = [F.count(F.lit(1)).alias("copies")]
    for c in cols:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_n_{c}")]
    per = order_lines.groupBy("row_id").agg(*aggs).filter(F.col("copies") > 1)
    same = None
    for c in cols:
        # Copies agree when the column is null on all of them, or non-null on all with one value.
        agree = ((F.col(f"_n_{c}") == 0)
                 | ((F.col(f"_n_{c}") == F.col("copies")) & (F.col(f"_lo_{c}") == F.col(f"_hi_{c}"))))
        same = agree if same is None else (same & agree)
    return per.select("row_id", "copies", same.alias("identical"))
