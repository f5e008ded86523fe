"""Column expressions shared by the analyses (all JVM-side built-ins)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL_MONEY = T.DecimalType(38, 2)

# Daypart bands of the line-count report: (label, first hour, last hour), inclusive.
COUNT_BANDS = (("Morning", 5, 10), ("Afternoon", 12, 15), ("Evening", 17, 19))
# Dayparts of the top-item report: (label, first hour, last hour), inclusive.
ITEM_BANDS = (("Morning", 5, 11), ("Afternoon", 12, 16), ("Evening", 17, 20))

# All characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_total(c: str | Column) -> Column:
    """Sum of a money column, widened to DECIMAL(38,2); null when no term is non-null."""
    return F.sum(as_col(c)).cast(TOTAL_MONEY)


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Round half away from zero (Spark's ``round``, unlike ``bround``)."""
    return F.round(c, scale)


def exact_average(total: Column, count: Column) -> Column:
    """``total / count`` of a money total, rounded once, half away from zero, to whole cents.

    Division of decimals rounds its quotient before ``round`` sees it, so the
    cents are divided as integers; null when the total is null.
    """
    cents = (total * 100).cast("long")
    rounded = F.call_function("div", 2 * F.abs(cents) + count, 2 * count)
    return (F.when(cents < 0, -rounded).otherwise(rounded).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(TOTAL_MONEY)


def stripped(c: str | Column) -> Column:
    """Text without surrounding white space of any kind; null when nothing is left."""
    return F.nullif(F.btrim(as_col(c), F.lit(WHITE_SPACE)), F.lit(""))


def hour_start(ts: str | Column) -> Column:
    """Start of the wall-clock hour of a TIMESTAMP_NTZ, whatever the session time zone."""
    t = as_col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def time_text_seconds(c: str | Column) -> Column:
    """Seconds since midnight of an ``HH:mm:ss`` text."""
    parts = F.split(as_col(c), ":")
    return (parts.getItem(0).cast("int") * 3600 + parts.getItem(1).cast("int") * 60
            + parts.getItem(2).cast("int"))


def time_of_day_seconds(ts: str | Column) -> Column:
    """Seconds since midnight of a timestamp, to the second."""
    t = as_col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def band(hour: Column, bands, otherwise: str | None) -> Column:
    """Label of the first inclusive hour band containing ``hour``, else ``otherwise``."""
    expr = None
    for label, lo, hi in bands:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


def week_start(d: str | Column) -> Column:
    """Monday on or before a date."""
    return F.trunc(as_col(d), "week")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE; null when either is null or den is 0."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def ceil_long(c: Column) -> Column:
    return F.ceil(c).cast("long")


def utc_instant(ts: str | Column) -> Column:
    """A wall-clock TIMESTAMP_NTZ as the TIMESTAMP of that wall-clock time in UTC.

    Streaming watermarks need TIMESTAMP; reading the wall clock as UTC keeps
    differences between times exact whatever the session time zone.
    """
    t = as_col(ts)
    return F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                            F.extract(F.lit("SECOND"), t), F.lit("UTC"))


def attach_scalars(df, one_row):
    """Add the columns of a one-row relation (a global aggregate) to every row of ``df``.

    Planned as an uncorrelated scalar subquery: evaluated once and inlined as
    a constant, so no join is needed and nothing of ``df`` moves.
    """
    names = one_row.columns
    packed = one_row.select(F.struct(*names).alias("_scalars")).scalar()
    return df.withColumn("_scalars", packed).select("*", *[F.col(f"_scalars.{n}").alias(n) for n in names]).drop("_scalars")
