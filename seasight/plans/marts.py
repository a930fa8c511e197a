"""The reporting marts: daily profit, cost analysis, competitor prices and the price index.

Every mart aggregates each fact table on its own before any join, so facts
never fan out against each other, and joins only to dimensions whose size is
bounded by the calendar span or a fixed code list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasight.functions import money, ratio
from seasight.functions.ids import with_previous
from seasight.operators.calendar import DEFAULT_FIRST, DEFAULT_LAST, calendar_between
from seasight.operators.conform import conform_snapshots

LATEST_KEYS = ("checkin_date_key", "competitor_hotel_name", "source_platform", "room_type_raw")
SUMMARY_KEYS = (
    "checkin_date",
    "source_platform",
    "hotel_id",
    "competitor_hotel_name",
    "star_rating",
    "mapped_room_type_id",
)
OWN_HOTEL_ID = 1
PROFITPAR_TARGET = 765000


def _calendar(spark, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    # A few hundred rows bounded by the span: always safe to broadcast.
    return F.broadcast(calendar_between(spark, first, last).select("date_key", "full_date"))


def daily_totals(revenue: DataFrame, cost: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per date key: revenue, cost and inventory sums, each table summed on its own.

    The three inputs are stacked and aggregated in one pass, so there is a
    single shuffle with map-side partial sums and no join between facts.  A
    measure stays null where its table has no (non-null) value for the key.
    """
    dec = "decimal(15,2)"
    nothing = {
        "rooms_sold": F.lit(None).cast("bigint"),
        "net_revenue": F.lit(None).cast(dec),
        "gross_revenue": F.lit(None).cast(dec),
        "cost": F.lit(None).cast(dec),
        "sellable_rooms": F.lit(None).cast("bigint"),
    }

    def part(df, **measures):
        cols = {**nothing, **measures}
        return df.select(F.col("date_key").cast("int").alias("date_key"), *[v.alias(k) for k, v in cols.items()])

    stacked = (
        part(
            revenue,
            rooms_sold=F.col("rooms_sold").cast("bigint"),
            net_revenue=money("net_room_revenue"),
            gross_revenue=money("gross_room_revenue"),
        )
        .unionByName(part(cost, cost=money("cost_amount")))
        .unionByName(part(inventory, sellable_rooms=F.col("sellable_rooms").cast("bigint")))
    )
    return stacked.groupBy("date_key").agg(
        F.sum("rooms_sold").alias("rooms_sold"),
        F.sum("net_revenue").cast("decimal(25,2)").alias("net_revenue"),
        F.sum("gross_revenue").cast("decimal(25,2)").alias("gross_revenue"),
        F.sum("cost").cast("decimal(25,2)").alias("cost"),
        F.sum("sellable_rooms").alias("sellable_rooms"),
    )


def mart_profitpar_daily(
    revenue: DataFrame, cost: DataFrame, inventory: DataFrame, first=DEFAULT_FIRST, last=DEFAULT_LAST
) -> DataFrame:
    """Daily net profit, margin, ProfitPAR, RevPAR and ADR per calendar date.

    A date is kept when it has sellable rooms or net revenue; ratios are 0
    when their denominator is not above 0.  RevPAR and ADR use net revenue.
    """
    totals = daily_totals(revenue, cost, inventory).where(
        F.col("sellable_rooms").isNotNull() | F.col("net_revenue").isNotNull()
    )
    days = _calendar(revenue.sparkSession, first, last)
    joined = totals.join(days, "date_key")
    avail = F.coalesce("sellable_rooms", F.lit(0)).cast("bigint")
    sold = F.coalesce("rooms_sold", F.lit(0)).cast("bigint")
    net = F.coalesce("net_revenue", F.lit(0).cast("decimal(25,2)"))
    gross = F.coalesce("gross_revenue", F.lit(0).cast("decimal(25,2)"))
    cost_ = F.coalesce("cost", F.lit(0).cast("decimal(25,2)"))
    out = joined.select(
        F.col("full_date").alias("stay_date"),
        avail.alias("total_available_rooms"),
        sold.alias("total_rooms_sold"),
        net.alias("total_net_revenue"),
        gross.alias("total_gross_revenue"),
        cost_.alias("total_cost"),
        (net - cost_).cast("decimal(26,2)").alias("net_profit"),
    )
    return out.select(
        "*",
        ratio("net_profit", "total_net_revenue", 2, 100).alias("profit_margin_pct"),
        ratio("net_profit", "total_available_rooms", 2).alias("profitpar"),
        ratio("total_net_revenue", "total_available_rooms", 2).alias("revpar"),
        ratio("total_net_revenue", "total_rooms_sold", 2).alias("adr"),
    )


def mart_cost_analysis_daily(cost: DataFrame, categories: DataFrame, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """Cost facts labelled with stay date, category, department and fixed-cost flag; not aggregated."""
    days = _calendar(cost.sparkSession, first, last)
    # Spark broadcasts the category list on its size estimate and falls back to a sort-merge join.
    cats = categories.select("cost_category_id", "cost_name", "department", "is_fixed_cost")
    return (
        cost.join(days, "date_key")
        .join(cats, "cost_category_id")
        .select(
            F.col("full_date").alias("stay_date"),
            F.col("cost_name").alias("category_name"),
            "department",
            (F.col("is_fixed_cost") == 1).alias("is_fixed_cost"),
            money("cost_amount").alias("amount"),
        )
    )


def latest_snapshots(snapshots: DataFrame, hotels: DataFrame, keys=LATEST_KEYS) -> DataFrame:
    """Newest conformed snapshot per check-in date, hotel name, platform and raw room text.

    Ties on time go to the larger ``snapshot_id``; equal copies collapse to one.
    Ranking happens before the hotel lookup, and Spark limits each partition to
    its top row before the shuffle, so a busy hotel cannot pile up in one task.
    """
    conformed = conform_snapshots(snapshots, with_failures=False)
    w = Window.partitionBy(*keys).orderBy(F.col("snapshot_datetime").desc(), F.col("snapshot_id").desc())
    newest = conformed.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
    stars = hotels.select("hotel_id", "star_rating")
    return newest.join(stars, "hotel_id", "left").select(*conformed.columns, "star_rating")


def mart_competitor_pricing_summary(latest: DataFrame) -> DataFrame:
    """Price statistics per check-in date, platform, hotel and room class over the newest snapshots."""
    price = F.col("discounted_price_vnd")
    rating = F.col("rating_score")
    return latest.groupBy(*SUMMARY_KEYS).agg(
        F.round(F.sum(price) / F.count(price), 0).cast("decimal(15,0)").alias("avg_discounted_price_vnd"),
        F.min(price).alias("min_price_vnd"),
        F.max(price).alias("max_price_vnd"),
        F.count_if(F.col("is_sold_out")).alias("sold_out_count"),
        F.round(F.sum(rating) / F.count(rating), 1).cast("decimal(3,1)").alias("avg_rating"),
    )


def market_average_price(summary: DataFrame, exclude_hotel_id: int | None = None) -> DataFrame:
    """Per check-in date, the mean of the groups' rounded average prices, each group weighing 1.

    With ``exclude_hotel_id`` that hotel's groups are left out (null ids stay).
    """
    if exclude_hotel_id is not None:
        summary = summary.where(F.col("hotel_id").isNull() | (F.col("hotel_id") != exclude_hotel_id))
    avg = F.col("avg_discounted_price_vnd")
    return summary.groupBy(F.col("checkin_date").alias("date")).agg(
        F.round(F.sum(avg) / F.count(avg), 0).cast("decimal(15,0)").alias("market_avg_price_vnd")
    )


def mart_own_vs_market_price(market: DataFrame, profitpar: DataFrame) -> DataFrame:
    """Own ADR as a percentage of the market price, one row per market date."""
    own = profitpar.select(F.col("stay_date").alias("date"), F.col("adr").alias("own_adr"))
    m = F.col("market_avg_price_vnd")
    adr = F.col("own_adr").cast("decimal(20,2)")
    index = F.round(F.try_divide(adr * F.lit(100), m.cast("decimal(20,0)")), 2).cast("double")
    return market.join(own, "date", "left").select(
        "date",
        "own_adr",
        "market_avg_price_vnd",
        F.when(m.isNotNull() & (m > 0) & F.col("own_adr").isNotNull(), index).alias("price_index"),
    )


PRICE_SERIES_KEYS = ("checkin_date_key", "competitor_hotel_name", "source_platform", "room_type_raw", "search_los")


def competitor_price_changes(snapshots: DataFrame, keys=PRICE_SERIES_KEYS) -> DataFrame:
    """Each competitor price move: an observation whose price differs from the previous one of the same search.

    A search series is one check-in date, hotel name, platform, raw room text
    and stay length, ordered by observation time (ties by id).  Equal copies
    of a snapshot count once.  Only prices above 0 take part, so a
    sold-out spell is skipped and the next price is compared with the last
    one before it.
    """
    conformed = conform_snapshots(snapshots, with_failures=False).dropDuplicates(["snapshot_id"])
    priced = conformed.where(F.col("discounted_price_vnd") > 0).select(
        *keys,
        "checkin_date",
        "hotel_id",
        "snapshot_id",
        F.col("snapshot_datetime").alias("observed_at"),
        F.col("discounted_price_vnd").alias("price_vnd"),
    )
    # The previous observation comes from a distributed numbering, not a
    # window, so one heavily observed search never lands in a single task.
    series = with_previous(
        priced, list(keys), [F.col("observed_at"), F.col("snapshot_id")], ["observed_at", "price_vnd"]
    )
    moved = series.where(F.col("previous_price_vnd").isNotNull() & (F.col("price_vnd") != F.col("previous_price_vnd")))
    change = (F.col("price_vnd") - F.col("previous_price_vnd")).cast("decimal(16,2)")
    return moved.select(
        "checkin_date",
        *[k for k in keys if k != "checkin_date_key"],
        "hotel_id",
        "snapshot_id",
        "observed_at",
        "previous_observed_at",
        "previous_price_vnd",
        "price_vnd",
        change.alias("change_vnd"),
        ratio(change, F.col("previous_price_vnd"), 2, 100).alias("change_pct"),
    )
