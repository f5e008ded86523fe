"""Customer reports. The typed till name is the only customer identity.

Every per-name aggregate is written so a very common name (or the null name)
is combined map-side before the shuffle; no window is partitioned by raw name
over line-level rows.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cafeflow.functions.columns import attach_scalars, money_total
from cafeflow.plans.model import distinct_lines, lines_by_order
from cafeflow.session import checkpoint_root


def frequent_customers(order_lines: DataFrame, min_lines: int = 14) -> DataFrame:
    """Names with at least ``min_lines`` lines in one (month, ISO week, 7-day block of month) group."""
    ts = F.col("created_at")
    return (distinct_lines(order_lines)
            .groupBy("cust_name", F.month(ts).alias("month"), F.weekofyear(ts).alias("week_of_year"),
                     (F.floor((F.dayofmonth(ts) - 1) / 7) + 1).cast("int").alias("week_of_month"))
            .agg(F.count(F.lit(1)).alias("total_orders"))
            .filter(F.col("total_orders") >= min_lines))


def _cutoff(as_of, days: int) -> Column:
    day = F.current_date() if as_of is None else F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))
    return F.date_sub(day, days).cast("timestamp_ntz")


def _names_with_recency(order_lines: DataFrame, as_of, days: int) -> DataFrame:
    """One row per distinct name (null included) with ``recent``: any line after the cutoff.

    Copies of a line change neither, so lines are not made distinct first.
    """
    recent = F.coalesce(F.col("created_at") > _cutoff(as_of, days), F.lit(False))
    return order_lines.groupBy("cust_name").agg(F.max(recent).alias("recent"))


def lapsed_customers(order_lines: DataFrame, as_of="2024-03-15", days: int = 30) -> DataFrame:
    """Names with no line after midnight ``days`` before ``as_of``, under SQL ``NOT IN`` rules.

    A recent line with a null name empties the result; with no recent line at
    all every name, null included, is returned. Decided from a one-row summary
    of the per-name table rather than a broadcast of every recent name.
    """
    names = _names_with_recency(order_lines, as_of, days)
    flags = names.agg(F.max("recent").alias("_any"),
                      F.max(F.when(F.col("cust_name").isNull(), F.col("recent"))).alias("_null_recent"))
    keep = (F.when(F.coalesce(F.col("_null_recent"), F.lit(False)), F.lit(False))
            .when(~F.coalesce(F.col("_any"), F.lit(False)), F.lit(True))
            .otherwise(F.col("cust_name").isNotNull() & ~F.col("recent")))
    return attach_scalars(names, flags).filter(keep).select("cust_name")


def lapsed_customers_today(order_lines: DataFrame, days: int = 30) -> DataFrame:
    """``lapsed_customers`` against the date the job runs."""
    return lapsed_customers(order_lines, as_of=None, days=days)


def lapsed_customers_anti(order_lines: DataFrame, as_of="2024-03-15", days: int = 30) -> DataFrame:
    """Anti-join form: names that no recent line carries; a null name is always returned."""
    names = _names_with_recency(order_lines, as_of, days)
    return names.filter(F.col("cust_name").isNull() | ~F.col("recent")).select("cust_name")


def loyal_customers(order_lines: DataFrame, min_lines: int = 10, min_days: int = 5) -> DataFrame:
    """Names with at least ``min_lines`` lines over at least ``min_days`` distinct dates."""
    per_day = (distinct_lines(order_lines).groupBy("cust_name", F.to_date("created_at").alias("d"))
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_day.groupBy("cust_name").agg(F.sum("n").alias("total_orders"), F.count("d").alias("distinct_order_days"))
            .filter((F.col("total_orders") >= min_lines) & (F.col("distinct_order_days") >= min_days)))


def customer_rfm(order_lines: DataFrame, menu_items: DataFrame, as_of=None) -> DataFrame:
    """Recency (days), frequency (orders, lines) and spend per named customer."""
    lines = distinct_lines(order_lines)
    menu = menu_items.select("item_id", "item_price")
    named = lines.filter(F.col("cust_name").isNotNull()).join(menu, "item_id", "left")
    per_order = (named.groupBy("cust_name", "order_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.max("created_at").alias("last"),
                      F.sum(F.col("quantity") * F.col("item_price")).alias("s")))
    per_name = per_order.groupBy("cust_name").agg(
        F.max("last").alias("last_purchase"), F.count(F.lit(1)).alias("orders"), F.sum("n").alias("lines"),
        money_total("s").alias("spend"))
    if as_of is None:
        ref = order_lines.agg(F.date_add(F.to_date(F.max("created_at")), 1).alias("_as_of"))
    else:
        ref = order_lines.sparkSession.range(1).select(F.lit(dt.date.fromisoformat(str(as_of))).alias("_as_of"))
    return (attach_scalars(per_name, ref)
            .withColumn("recency_days", F.datediff(F.col("_as_of"), F.to_date("last_purchase")).cast("int"))
            .select("cust_name", "last_purchase", "recency_days", "orders", "lines", "spend"))


def new_vs_returning_customers(order_lines: DataFrame) -> DataFrame:
    """Per year and month: active names, first-time names and returning names."""
    lines = order_lines.filter(F.col("cust_name").isNotNull() & F.col("created_at").isNotNull())
    ym = F.year("created_at") * 12 + F.month("created_at") - 1
    # A name has one entry for each calendar month.
    names = lines.groupBy("cust_name").agg(F.collect_set(ym).alias("yms"))
    return (names.select(F.array_min("yms").alias("first_ym"), F.explode("yms").alias("ym"))
            .groupBy("ym").agg(F.count(F.lit(1)).alias("active"),
                               F.count_if(F.col("ym") == F.col("first_ym")).alias("new_customers"))
            .select((F.floor(F.col("ym") / 12)).cast("int").alias("year"), (F.col("ym") % 12 + 1).cast("int").alias("month"),
                    "active", "new_customers", (F.col("active") - F.col("new_customers")).alias("returning_customers")))


def name_key_text(name: str | None) -> str | None:
    """NFC form, trimmed, inner white space runs made one space, case-folded."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(name_key_text)


def customer_name_variants(order_lines: DataFrame) -> DataFrame:
    """Name keys typed in more than one raw spelling, with the spellings and their lines.

    Lines are first counted per raw name, so the Python key function sees each
    distinct name once, not each line.
    """
    per_name = (distinct_lines(order_lines).filter(F.col("cust_name").isNotNull())
                .groupBy("cust_name").agg(F.count(F.lit(1)).alias("n")))
    keyed = per_name.withColumn("name_key", _name_key("cust_name"))
    return (keyed.groupBy("name_key").agg(F.array_sort(F.collect_list("cust_name")).alias("spellings"),
                                          F.sum("n").alias("lines"))
            .filter(F.size("spellings") > 1))


def _keyed_names(order_lines: DataFrame) -> DataFrame:
    """``name`` (key without case and white space) and ``lines`` of every customer name."""
    per_name = (distinct_lines(order_lines).filter(F.col("cust_name").isNotNull()).groupBy("cust_name").agg(F.count(F.lit(1)).alias("n")))
    return per_name.groupBy(_name_key("cust_name").alias("name")).agg(F.sum("n").alias("lines")).filter("name <> ''")


def customer_name_typos(order_lines: DataFrame) -> DataFrame:
    """Pairs of customer names that one inserted, removed or replaced character turns into each other.

    Every name is filed under itself and under what is left of it without each
    of its characters. Names that differ by a replaced character meet where that
    character is left out, and a shorter name meets the longer one there. So
    names are joined on equal keys, and only the pairs found are compared.
    """
    checkpoint_root(order_lines.sparkSession)
    names = _keyed_names(order_lines).checkpoint()
    without = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))).alias("rest")))
    shorter = names.select("name", "lines", F.explode(without).alias("cut")).select("name", "lines", "cut.*")
    other = shorter.select(F.col("name").alias("other_name"), F.col("lines").alias("other_lines"), "at", "rest")
    replaced = shorter.join(other, ["at", "rest"]).filter("name < other_name").drop("at", "rest")
    whole = names.select(F.col("name").alias("other_name"), F.col("lines").alias("other_lines"), F.xxhash64("name").alias("rest"))
    longer = shorter.join(whole, "rest").select(
        F.least("name", "other_name").alias("name"), F.when(F.col("name") < F.col("other_name"), F.col("lines")).otherwise(F.col("other_lines")).alias("lines"),
        F.greatest("name", "other_name").alias("other_name"),
        F.when(F.col("name") < F.col("other_name"), F.col("other_lines")).otherwise(F.col("lines")).alias("other_lines"))
    return (replaced.unionByName(longer).filter(F.levenshtein("name", "other_name") == 1).distinct()
            .select("name", "other_name", F.col("lines").alias("name_lines"), "other_lines"))


def customer_return_curve(order_lines: DataFrame) -> DataFrame:
    """How likely customers are still away after each number of days without a purchase.

    Every date on which a name buys is a case that ends when the name buys
    again. Names that have not come back count as away for the days observed, so
    recent customers do not look lapsed (Kaplan-Meier estimate). One row for
    each number of days after which somebody returned.
    """
    dated = order_lines.filter(F.col("created_at").isNotNull()).select("cust_name", F.to_date("created_at").alias("day"))
    # A name has at most one row for each calendar date.
    bought = dated.filter(F.col("cust_name").isNotNull()).distinct()
    following = F.lead("day").over(Window.partitionBy("cust_name").orderBy("day"))
    cases = attach_scalars(bought.withColumn("back", following), dated.agg(F.max("day").alias("latest")))
    per_length = (cases.groupBy(F.datediff(F.coalesce("back", "latest"), "day").alias("days"))
                  .agg(F.count(F.lit(1)).alias("cases"), F.count("back").alias("returned")))
    # From here on there is one row for each number of days.
    longer = Window.orderBy(F.desc("days"))
    stay = 1 - F.col("returned") / F.col("at_risk")
    return (per_length.withColumn("at_risk", F.sum("cases").over(longer)).filter("returned > 0")
            .withColumn("share_away", F.product(stay).over(Window.orderBy("days"))).select("days", "at_risk", "returned", "share_away"))


def order_header_conflicts(order_lines: DataFrame) -> DataFrame:
    """Orders whose lines disagree on name or time (a null counts as its own value)."""
    def distinct_with_null(c: str) -> Column:
        return F.size(F.collect_set(c)) + F.max(F.col(c).isNull().cast("int"))

    return (distinct_lines(order_lines).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        distinct_with_null("cust_name").cast("long").alias("name_count"),
        distinct_with_null("created_at").cast("long").alias("time_count"),
        F.min("created_at").alias("first_time"), F.max("created_at").alias("last_time"))
        .filter((F.col("name_count") > 1) | (F.col("time_count") > 1)))


def basket_size_distribution(order_lines: DataFrame) -> DataFrame:
    """Orders and units per basket size (lines per order), with each size's share of orders."""
    per_order = lines_by_order(order_lines, ("row_id", "order_id", "quantity")).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("basket_lines"), F.sum("quantity").alias("u"))
    sizes = per_order.groupBy("basket_lines").agg(F.count(F.lit(1)).alias("orders"), F.sum("u").alias("units"))
    total = sizes.agg(F.sum("orders").alias("_all"))
    return (attach_scalars(sizes, total)
            .withColumn("share", F.col("orders") / F.col("_all")).drop("_all"))
