"""Date dimension keyed by INT ``yyyyMMdd``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasight.functions import date_key, key_to_date

# Public holidays observed every year, as (MM-dd, name).
RECURRING_HOLIDAYS: tuple[tuple[str, str], ...] = (
    ("01-01", "New Year"),
    ("04-30", "Reunification Day"),
    ("05-01", "Labour Day"),
    ("09-02", "National Day"),
)

# Lunar New Year holiday spans, as (first day, last day, name).
HOLIDAY_SPANS: tuple[tuple[str, str, str], ...] = (
    ("2025-01-29", "2025-02-04", "Tet"),
    ("2026-02-16", "2026-02-22", "Tet"),
)

PEAK_MONTHS = (6, 7, 8)

# English names, independent of the JVM locale: ISO weekdays from Monday, months from January.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# The stay span the marts report on.
DEFAULT_FIRST = dt.date(2025, 6, 1)
DEFAULT_LAST = dt.date(2026, 8, 31)


def holiday_name(d: Column, recurring=RECURRING_HOLIDAYS, spans=HOLIDAY_SPANS) -> Column:
    """The holiday a date falls on, or null."""
    md = F.date_format(d, "MM-dd")
    expr = None
    for first, last, name in spans:
        cond = d.between(F.lit(first).cast("date"), F.lit(last).cast("date"))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    for day, name in recurring:
        cond = md == day
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def calendar_columns(d: Column, recurring=RECURRING_HOLIDAYS, spans=HOLIDAY_SPANS, peak_months=PEAK_MONTHS) -> list[Column]:
    """The fifteen calendar columns of a DATE column."""
    iso_dow = F.weekday(d) + 1
    peak = F.month(d).isin(*peak_months)
    holiday = holiday_name(d, recurring, spans)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        iso_dow.cast("int").alias("day_of_week"),
        F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), iso_dow.cast("int")).alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_number"),
        F.month(d).alias("month_number"),
        F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(d)).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.when(peak, F.lit("Peak Summer")).otherwise(F.lit("Non-peak")).alias("season_name"),
        peak.alias("is_peak_month"),
        (iso_dow >= 6).alias("is_weekend"),
        holiday.isNotNull().alias("is_holiday"),
        holiday.alias("holiday_name"),
    ]


def calendar_between(spark: SparkSession, first=DEFAULT_FIRST, last=DEFAULT_LAST, **kw) -> DataFrame:
    """One row per date from ``first`` to ``last`` inclusive."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))).alias("d")
    )
    return days.select(*calendar_columns(F.col("d"), **kw))


def calendar_over(key_columns: list[Column] | None = None, date_columns=(), **kw) -> DataFrame:
    """One row per date between the earliest and latest real date found in the inputs.

    ``key_columns`` are single-column DataFrames of INT ``yyyyMMdd`` keys (nulls and
    impossible keys ignored) and ``date_columns`` single-column DataFrames of DATEs.
    The range is one global min/max aggregate, so only two values cross the shuffle.
    """
    parts = [k.select(key_to_date(k.columns[0]).alias("d")) for k in (key_columns or [])]
    parts += [d.select(F.col(d.columns[0]).cast("date").alias("d")) for d in date_columns]
    dates = parts[0]
    for p in parts[1:]:
        dates = dates.unionByName(p)
    span = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return days.select(*calendar_columns(F.col("d"), **kw))
