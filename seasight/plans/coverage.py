"""Search coverage: which searches were expected, which were observed, and what is still pending.

Price observations are collected per platform, check-in date and stay length.
These jobs compare what was collected with the expected search grid and
summarise collection health; they all read the stored snapshot table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasight.functions import norm_name, utc_date

# Months searched by default, as (year, month).
DEFAULT_MONTHS: tuple[tuple[int, int], ...] = ((2026, 6), (2026, 7), (2026, 8))
# Stay lengths searched per platform.
DEFAULT_STAY_LENGTHS: dict[str, tuple[int, ...]] = {"booking": (1,), "Tripviet.example": (1, 2)}
DEFAULT_AS_OF = dt.date(2026, 5, 20)
SUCCESS = "success"


def _platform_key(c="source_platform"):
    return F.lower(F.col(c))


def search_grid(
    spark: SparkSession,
    snapshots: DataFrame,
    months=DEFAULT_MONTHS,
    stay_lengths=DEFAULT_STAY_LENGTHS,
) -> DataFrame:
    """Every day of the chosen months per platform and stay length, with days it was observed."""
    grid = expected_searches(spark, months, stay_lengths)
    observed = (
        snapshots.where(F.col("scrape_status") == SUCCESS)
        .groupBy(_platform_key().alias("_p"), "checkin_date", "search_los")
        .agg(F.count_distinct(utc_date("snapshot_datetime")).alias("observed_days"))
    )
    cond = [
        F.lower(grid["platform"]) == observed["_p"],
        grid["checkin_date"] == observed["checkin_date"],
        grid["search_los"] == observed["search_los"],
    ]
    return grid.join(observed, cond, "left").select(
        grid["platform"],
        grid["checkin_date"],
        grid["search_los"],
        F.date_add(grid["checkin_date"], grid["search_los"]).alias("checkout_date"),
        F.coalesce(observed["observed_days"], F.lit(0)).cast("bigint").alias("observed_days"),
    )


def expected_searches(spark: SparkSession, months=DEFAULT_MONTHS, stay_lengths=DEFAULT_STAY_LENGTHS) -> DataFrame:
    """One row per platform, stay length and check-in day of the chosen months.

    The parameter rows (platform, stay length, month) are few; each expands to
    its month's days with ``explode(sequence)``, so no join is needed.
    """
    rows = [
        (p, int(n), dt.date(y, m, 1).isoformat()) for p, ns in stay_lengths.items() for n in ns for y, m in months
    ]
    params = spark.createDataFrame(rows, "platform string, search_los int, first string")
    first = F.col("first").cast("date")
    return params.select(
        "platform", F.explode(F.sequence(first, F.last_day(first))).alias("checkin_date"), "search_los"
    )


def collected_dates(snapshots: DataFrame, platforms=tuple(DEFAULT_STAY_LENGTHS), as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct check-in dates per platform with a successful snapshot observed on ``as_of`` (UTC)."""
    spark = snapshots.sparkSession
    wanted = spark.createDataFrame([(p, p.lower()) for p in platforms], "platform string, _p string")
    # A range of the stored column, so that the scan can skip other days.
    start = dt.datetime.fromisoformat(str(as_of)[:10]).replace(tzinfo=dt.timezone.utc)
    observed = F.col("snapshot_datetime")
    hits = (
        snapshots.where((F.col("scrape_status") == SUCCESS) & (observed >= F.lit(start)) & (observed < F.lit(start + dt.timedelta(days=1))))
        .select(_platform_key().alias("_p"), "checkin_date")
        .distinct()
    )
    return hits.join(F.broadcast(wanted), "_p").select("platform", "checkin_date")


def pending_searches(
    spark: SparkSession,
    snapshots: DataFrame,
    as_of=DEFAULT_AS_OF,
    months=DEFAULT_MONTHS,
    stay_lengths=DEFAULT_STAY_LENGTHS,
) -> DataFrame:
    """Grid rows whose platform and check-in date have no success observed on ``as_of``."""
    grid = search_grid(spark, snapshots, months, stay_lengths).drop("observed_days")
    done = collected_dates(snapshots, tuple(stay_lengths), as_of)
    return grid.join(done, ["platform", "checkin_date"], "left_anti")


def snapshot_status_summary(snapshots: DataFrame) -> DataFrame:
    """Rows per scrape status, sorted, each carrying the overall totals and an ok/warning verdict."""
    by_status = snapshots.groupBy("scrape_status").agg(F.count(F.lit(1)).alias("status_count"))
    # Only one row per distinct status reaches this window.
    everything = Window.partitionBy()
    total = F.sum("status_count").over(everything)
    success = F.sum(F.when(F.col("scrape_status") == SUCCESS, F.col("status_count")).otherwise(0)).over(everything)
    out = by_status.select(
        "scrape_status",
        "status_count",
        total.cast("bigint").alias("total_count"),
        success.cast("bigint").alias("success_count"),
    )
    out = out.withColumn("warning_count", F.col("total_count") - F.col("success_count"))
    out = out.withColumn("overall_status", F.when(F.col("warning_count") == 0, "ok").otherwise("warning"))
    return out.orderBy("scrape_status")


def collection_coverage(snapshots: DataFrame) -> DataFrame:
    """Per platform and check-in date: distinct UTC days with a success, first and last such day."""
    day = utc_date("snapshot_datetime")
    return (
        snapshots.where(F.col("scrape_status") == SUCCESS)
        .groupBy(_platform_key().alias("platform"), "checkin_date")
        .agg(
            F.count_distinct(day).alias("collect_days"),
            F.min(day).alias("first_collected"),
            F.max(day).alias("last_collected"),
            F.count(F.lit(1)).alias("snapshot_count"),
        )
    )


def approx_distinct_hotels_by_checkin(snapshots: DataFrame, registers_log2: int = 16) -> DataFrame:
    """Distinct hotels (trimmed, lower-cased names) per check-in date and platform, estimated.

    Every group gets a HyperLogLog sketch, merged map-side, so a busy date
    never ships its names through the shuffle.  With 2^16 registers the error
    is about 0.4%, and small groups are counted without error.
    """
    name = norm_name("competitor_hotel_name")
    return snapshots.groupBy("checkin_date", _platform_key().alias("platform")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(name, registers_log2)), F.lit(0)).cast("bigint").alias("approx_hotels"),
        F.count(F.lit(1)).alias("snapshot_count"),
    )


def approx_price_quantiles(snapshots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of successful positive prices per check-in date and platform."""
    price = F.col("discounted_price_vnd").cast("double")
    q = F.percentile_approx(price, [0.5, 0.9], accuracy)
    g = (
        snapshots.where((F.col("scrape_status") == SUCCESS) & (price > 0) & ~F.isnan(price))
        .groupBy("checkin_date", _platform_key().alias("platform"))
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("price_count"))
    )
    return g.select(
        "checkin_date",
        "platform",
        F.col("_q")[0].alias("p50_price"),
        F.col("_q")[1].alias("p90_price"),
        "price_count",
    )

