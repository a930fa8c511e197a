"""Stay-level facts derived from bookings, and the KPI tables built on them.

A booking that was stayed (status present and not cancelled, checkout after
check-in) becomes one row per night; its money is split evenly across the
nights without rounding.  Everything downstream aggregates those nights.
Expanding a booking is a per-row ``explode``: no shuffle, and a frequent
customer or channel cannot concentrate work in one task before the partial
aggregation that follows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seasight.functions import date_key, key_to_date, money, ratio, share, sum_shares, trim_ws
from seasight.operators.calendar import DEFAULT_FIRST, DEFAULT_LAST, calendar_between
from seasight.operators.keys import stored_hits
from seasight.plans.marts import PROFITPAR_TARGET

NIGHT_KEYS = ("stay_date", "room_type_id", "channel_id", "segment_id", "promotion_id")
MARKETING_DEPARTMENT = "Sales & Marketing"
SEASON_FIRST_CHECKIN = DEFAULT_FIRST
SEASON_LAST_CHECKOUT = "2026-09-01"

DEC = "decimal(25,2)"


def _status(c="booking_status") -> Column:
    return F.upper(trim_ws(F.col(c)))


def is_cancelled() -> Column:
    """False also where there is no status."""
    return F.coalesce(_status() == "CANCELLED", F.lit(False))


def is_stayed() -> Column:
    """Status present and not cancelled, and checkout strictly after check-in."""
    return (
        F.col("booking_status").isNotNull()
        & (_status() != "CANCELLED")
        & (F.col("checkout_date") > F.col("checkin_date"))
    )


def settled_stays(bookings: DataFrame) -> DataFrame:
    """Stayed bookings, re-sent copies once, without any booking that also has a cancelled row."""
    gone = bookings.where(_status() == "CANCELLED").select("booking_id").distinct()
    return bookings.where(F.coalesce(is_stayed(), F.lit(False))).distinct().join(gone, "booking_id", "left_anti")


def booking_measures(bookings: DataFrame) -> DataFrame:
    """Nights, lead time and contribution (gross less commission and promotion) per booking row."""
    contribution = money("gross_room_revenue") - money("commission_amount") - money("promotion_cost")
    return bookings.select(
        "booking_id",
        F.datediff("checkout_date", "checkin_date").alias("stay_nights"),
        F.datediff("checkin_date", "booking_date").alias("lead_time_days"),
        contribution.cast("decimal(15,2)").alias("contribution_profit"),
    )


def nights(bookings: DataFrame, measures=("gross_room_revenue", "commission_amount", "promotion_cost"), also: tuple[str, ...] = ()) -> DataFrame:
    """One row per stayed night, with the columns ``also``; each money measure is an even share, to be added up with ``sum_shares``."""
    stayed = bookings.where(F.coalesce(is_stayed(), F.lit(False)))
    n = F.datediff("checkout_date", "checkin_date")
    per_night = {m: share(money(m), n) for m in measures}
    return stayed.select(
        F.explode(F.sequence(F.col("checkin_date"), F.date_sub("checkout_date", 1))).alias("stay_date"),
        "room_type_id",
        "channel_id",
        "segment_id",
        "promotion_id",
        *also,
        *[v.alias(k) for k, v in per_night.items()],
    )


def room_nights(bookings: DataFrame) -> DataFrame:
    """Nights totalled into daily revenue by stay date and booking keys."""
    return (
        nights(bookings, ("gross_room_revenue", "commission_amount"))
        .groupBy(*NIGHT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("rooms_sold"),
            sum_shares("gross_room_revenue").alias("gross_room_revenue"),
            sum_shares("gross_room_revenue", less="commission_amount").alias("net_room_revenue"),
        )
    )


def distribution_cost_daily(bookings: DataFrame, channels: DataFrame) -> DataFrame:
    """Rooms, gross, commission and promotion cost per stay date and known channel."""
    known = channels.select("channel_id").distinct()
    per_night = nights(bookings).join(known, "channel_id", "left_semi")
    daily = per_night.groupBy("stay_date", "channel_id").agg(
        F.count(F.lit(1)).alias("rooms_sold_via_channel"),
        sum_shares("gross_room_revenue").alias("gross_revenue_via_channel"),
        sum_shares("commission_amount").alias("commission_amount"),
        sum_shares("promotion_cost").alias("promotion_cost"),
    )
    zero = F.lit(0).cast(DEC)
    marketing = F.lit(None).cast(DEC)
    return daily.select(
        F.concat(date_key("stay_date").cast("string"), F.lit("-"), F.col("channel_id").cast("string")).alias(
            "distribution_cost_id"
        ),
        date_key("stay_date").alias("date_key"),
        "stay_date",
        "channel_id",
        "rooms_sold_via_channel",
        "gross_revenue_via_channel",
        "commission_amount",
        "promotion_cost",
        marketing.alias("marketing_spend"),
        (F.coalesce("commission_amount", zero) + F.coalesce("promotion_cost", zero) + F.coalesce(marketing, zero))
        .cast(DEC)
        .alias("total_distribution_cost"),
    )


def sellable_inventory(room_types: DataFrame, inventory: DataFrame, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """Per calendar date and room type: total rooms less out-of-order rooms.

    The date grid is generated per room type with ``explode(sequence)``, so no
    cross join is planned; out-of-order rooms are summed per key first.
    """
    grid = room_types.select(
        F.explode(F.sequence(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))).alias("d"),
        "room_type_id",
        "total_rooms",
    ).select(date_key("d").alias("date_key"), "room_type_id", "total_rooms")
    held = inventory.groupBy("date_key", "room_type_id").agg(
        F.sum(F.col("out_of_order_rooms").cast("bigint")).alias("ooo")
    )
    ooo = F.coalesce("ooo", F.lit(0)).cast("bigint")
    return grid.join(held, ["date_key", "room_type_id"], "left").select(
        "date_key",
        "room_type_id",
        F.col("total_rooms").cast("int").alias("total_rooms"),
        ooo.alias("out_of_order_rooms"),
        (F.col("total_rooms") - ooo).cast("bigint").alias("sellable_rooms"),
    )


def overbooked_nights(bookings: DataFrame, room_types: DataFrame) -> DataFrame:
    """Stay dates and room types where stayed nights exceed the room type's rooms."""
    booked = (
        nights(bookings, ())
        .where(F.col("room_type_id").isNotNull())
        .groupBy("stay_date", "room_type_id")
        .agg(F.count(F.lit(1)).alias("rooms_booked"))
    )
    caps = room_types.select("room_type_id", F.col("total_rooms").cast("int").alias("rooms_available"))
    return (
        booked.join(caps, "room_type_id")
        .where(F.col("rooms_booked") > F.col("rooms_available"))
        .select(
            "stay_date",
            "room_type_id",
            "rooms_booked",
            "rooms_available",
            (F.col("rooms_booked") - F.col("rooms_available")).alias("excess"),
        )
    )


def daily_kpis_vs_target(
    inventory: DataFrame,
    revenue: DataFrame,
    cost: DataFrame,
    categories: DataFrame,
    distribution: DataFrame,
    first=DEFAULT_FIRST,
    last=DEFAULT_LAST,
    target: int = PROFITPAR_TARGET,
    marketing_department: str = MARKETING_DEPARTMENT,
) -> DataFrame:
    """Occupancy, gross ADR and RevPAR, profit after distribution and ProfitPAR against the target.

    Each source is reduced to per-date measures, the parts are stacked and
    summed in one aggregation, and only then joined to the calendar.
    """
    names = ["inv_rows", "avail", "sold", "gross", "commission", "promotion", "marketing", "operating"]

    def part(df: DataFrame, key: Column, **m) -> DataFrame:
        cols = [key.cast("int").alias("date_key")]
        for n in names:
            if n in m:
                cols.append(m[n].alias(n))
            elif n in ("inv_rows", "avail", "sold"):
                cols.append(F.lit(None).cast("bigint").alias(n))
            else:
                cols.append(F.lit(None).cast("decimal(27,2)").alias(n))
        return df.select(*cols)

    g, nr = money("gross_room_revenue"), money("net_room_revenue")
    dept = categories.select("cost_category_id", "department")
    costs = cost.join(dept, "cost_category_id")
    is_mkt = F.col("department") == marketing_department
    stacked = (
        part(inventory, F.col("date_key"), inv_rows=F.lit(1).cast("bigint"), avail=F.col("sellable_rooms").cast("bigint"))
        .unionByName(
            part(
                revenue,
                F.col("date_key"),
                sold=F.col("rooms_sold").cast("bigint"),
                gross=g.cast("decimal(27,2)"),
                commission=F.when(g.isNotNull() & nr.isNotNull(), g - nr).cast("decimal(27,2)"),
            )
        )
        .unionByName(part(distribution, F.col("date_key"), promotion=F.col("promotion_cost").cast("decimal(27,2)")))
        .unionByName(
            part(
                costs,
                F.col("date_key"),
                marketing=F.when(is_mkt, money("cost_amount")).cast("decimal(27,2)"),
                operating=F.when(~is_mkt, money("cost_amount")).cast("decimal(27,2)"),
            )
        )
    )
    sums = stacked.groupBy("date_key").agg(*[F.sum(n).alias(n) for n in names]).where(F.col("inv_rows") > 0)
    cal = F.broadcast(
        calendar_between(inventory.sparkSession, first, last).select(
            "date_key", "full_date", "month_number", "week_number", "day_name", "is_weekend"
        )
    )
    zero = F.lit(0).cast(DEC)

    def z(c: str) -> Column:
        return F.coalesce(F.col(c).cast(DEC), zero)

    j = sums.join(cal, "date_key")
    out = j.select(
        "date_key",
        F.col("full_date").alias("stay_date"),
        "month_number",
        "week_number",
        "day_name",
        "is_weekend",
        F.coalesce("avail", F.lit(0)).cast("bigint").alias("rooms_available"),
        F.coalesce("sold", F.lit(0)).cast("bigint").alias("rooms_sold"),
        z("gross").alias("gross_room_revenue"),
        z("commission").alias("commission_amount"),
        z("promotion").alias("promotion_cost"),
        z("operating").alias("total_operating_labor_cost"),
        z("marketing").alias("marketing_spend"),
    )
    out = out.withColumn("net_room_revenue", (F.col("gross_room_revenue") - F.col("commission_amount")).cast(DEC))
    out = out.withColumn(
        "profit_after_distribution",
        (
            F.col("net_room_revenue")
            - F.col("promotion_cost")
            - F.col("total_operating_labor_cost")
            - F.col("marketing_spend")
        ).cast(DEC),
    )
    out = out.select(
        "date_key",
        "stay_date",
        "month_number",
        "week_number",
        "day_name",
        "is_weekend",
        "rooms_available",
        "rooms_sold",
        ratio("rooms_sold", "rooms_available", 2, 100).alias("occupancy_rate_pct"),
        "gross_room_revenue",
        "commission_amount",
        "promotion_cost",
        "net_room_revenue",
        "total_operating_labor_cost",
        "marketing_spend",
        "profit_after_distribution",
        ratio("gross_room_revenue", "rooms_sold", 2).alias("adr"),
        ratio("gross_room_revenue", "rooms_available", 2).alias("revpar"),
        ratio("profit_after_distribution", "rooms_available", 2).alias("profitpar"),
        F.lit(target).cast("decimal(15,2)").alias("target_profitpar_2026"),
    )
    gap = F.lit(target).cast("decimal(20,2)") - F.col("profitpar").cast("decimal(20,2)")
    return out.withColumn("gap_to_target_profitpar", gap.cast("double"))


def monthly_kpis(daily: DataFrame) -> DataFrame:
    """Daily KPIs rolled up by month plus a TOTAL row, ratios taken of the sums."""
    d = daily.withColumn("month", F.date_format("stay_date", "yyyy-MM"))
    sums = d.rollup("month").agg(
        F.grouping("month").alias("_g"),
        F.sum("rooms_available").alias("room_nights_available"),
        F.sum("rooms_sold").alias("room_nights_sold"),
        F.sum("gross_room_revenue").cast(DEC).alias("gross_room_revenue"),
        F.sum("profit_after_distribution").cast(DEC).alias("profit_after_distribution"),
    )
    return sums.select(
        F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("month")).alias("month_number"),
        F.coalesce("room_nights_available", F.lit(0)).cast("bigint").alias("room_nights_available"),
        F.coalesce("room_nights_sold", F.lit(0)).cast("bigint").alias("room_nights_sold"),
        ratio("room_nights_sold", "room_nights_available", 2, 100).alias("avg_occupancy_rate_pct"),
        ratio("gross_room_revenue", "room_nights_sold", 0).alias("avg_adr"),
        ratio("gross_room_revenue", "room_nights_available", 0).alias("avg_revpar"),
        ratio("profit_after_distribution", "room_nights_available", 0).alias("avg_profitpar"),
        "gross_room_revenue",
        "profit_after_distribution",
    )


def monthly_kpis_from_bookings(
    bookings: DataFrame, room_types: DataFrame, inventory: DataFrame, first=DEFAULT_FIRST, last=DEFAULT_LAST
) -> DataFrame:
    """Monthly room nights, occupancy, ADR and RevPAR from stayed bookings against sellable inventory."""
    avail = sellable_inventory(room_types, inventory, first, last).select(
        F.date_format(key_to_date("date_key"), "yyyy-MM").alias("month"),
        F.col("sellable_rooms").alias("avail"),
        F.lit(None).cast("bigint").alias("sold"),
        F.lit(None).cast(DEC).alias("gross"),
    )
    lo, hi = F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date")
    sold = (
        room_nights(bookings)
        .where(F.col("stay_date").between(lo, hi))
        .select(
            F.date_format("stay_date", "yyyy-MM").alias("month"),
            F.lit(None).cast("bigint").alias("avail"),
            F.col("rooms_sold").alias("sold"),
            F.col("gross_room_revenue").alias("gross"),
        )
    )
    sums = avail.unionByName(sold).rollup("month").agg(
        F.grouping("month").alias("_g"),
        F.sum("avail").alias("a"),
        F.sum("sold").alias("s"),
        F.sum("gross").alias("g"),
    )
    a = F.coalesce("a", F.lit(0)).cast("bigint")
    s = F.coalesce("s", F.lit(0)).cast("bigint")
    g = F.coalesce(F.col("g"), F.lit(0)).cast(DEC)
    return sums.select(
        F.when(F.col("_g") == 1, F.lit("TOTAL")).otherwise(F.col("month")).alias("month_number"),
        a.alias("room_nights_available"),
        s.alias("room_nights_sold"),
        g.alias("gross_room_revenue"),
        ratio(s, a, 2, 100).alias("occupancy_rate_pct"),
        ratio(g, s, 0).alias("adr"),
        ratio(g, a, 0).alias("revpar"),
    )


def channel_contribution_monthly(distribution: DataFrame, channels: DataFrame) -> DataFrame:
    """Room nights, money and contribution per stay month and channel, with the month's night share."""
    m = distribution.groupBy(F.date_format("stay_date", "yyyy-MM").alias("month"), "channel_id").agg(
        F.sum("rooms_sold_via_channel").alias("room_nights"),
        F.sum("gross_revenue_via_channel").cast(DEC).alias("gross_revenue"),
        F.sum("commission_amount").cast(DEC).alias("commission_amount"),
        F.sum("promotion_cost").cast(DEC).alias("promotion_cost"),
    )
    # At most one row per channel per month reaches this window.
    month_total = F.sum("room_nights").over(Window.partitionBy("month"))
    zero = F.lit(0).cast(DEC)
    return m.join(channels.select("channel_id", "channel_name"), "channel_id", "left").select(
        "month",
        "channel_id",
        "channel_name",
        "room_nights",
        "gross_revenue",
        "commission_amount",
        "promotion_cost",
        (F.coalesce("gross_revenue", zero) - F.coalesce("commission_amount", zero) - F.coalesce("promotion_cost", zero))
        .cast("decimal(26,2)")
        .alias("contribution"),
        ratio(F.col("room_nights"), month_total, 2, 100).alias("room_night_share_pct"),
    )


def review_score_by_month(reviews: DataFrame, bookings: DataFrame) -> DataFrame:
    """Monthly review volume, mean on-scale score and reviews matching a known booking."""
    # Only booking ids that reviews mention are deduplicated, not every booking.
    known = stored_hits(reviews, bookings, ("booking_id",)).select(
        F.col("_s_booking_id").alias("booking_id"), F.lit(True).alias("_known")
    )
    on_scale = F.col("score").between(1, 10)
    scored = F.when(on_scale, F.col("score").cast("decimal(10,4)"))
    j = reviews.join(known, "booking_id", "left")
    g = j.groupBy(F.date_format("review_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count(scored).alias("scored_count"),
        F.sum(scored).alias("_s"),
        F.count_if(F.col("_known")).alias("matched_count"),
    )
    return g.select(
        "month",
        "review_count",
        "scored_count",
        F.when(F.col("scored_count") > 0, ratio("_s", "scored_count", 2)).alias("avg_score"),
        "matched_count",
    )


def qa_checks(
    bookings: DataFrame,
    reviews: DataFrame,
    overbooked: DataFrame,
    monthly: DataFrame,
    season_first=SEASON_FIRST_CHECKIN,
    season_last_checkout=SEASON_LAST_CHECKOUT,
    target: int = PROFITPAR_TARGET,
) -> DataFrame:
    """Five pass/fail checks and three informational metrics over the facts."""
    status = _status()
    counts = bookings.agg(
        F.count_if(
            F.col("booking_status").isNotNull()
            & (status != "CANCELLED")
            & (F.col("checkout_date").isNull() | (F.col("checkout_date") <= F.col("checkin_date")))
        ).alias("checkout_after_checkin"),
        F.count_if(F.col("gross_room_revenue") < 0).alias("non_negative_gross"),
        F.count_if(
            (F.col("checkin_date") < F.lit(str(season_first)).cast("date"))
            | (F.col("checkout_date") > F.lit(str(season_last_checkout)).cast("date"))
        ).alias("stay_dates_within_season"),
        F.count_if(status == "CANCELLED").alias("_cancelled"),
        F.count(F.lit(1)).alias("_all"),
    )
    dup_ids = (
        bookings.groupBy("booking_id").count().where("count > 1").agg(F.count(F.lit(1)).alias("unique_booking_id"))
    )
    over = overbooked.agg(F.count(F.lit(1)).alias("no_overbooking"))
    on_scale = F.when(F.col("score").between(1, 10), F.col("score").cast("decimal(10,4)"))
    rev = reviews.agg(F.sum(on_scale).alias("_rs"), F.count(on_scale).alias("_rn"))
    total = monthly.where(F.col("month_number") == "TOTAL").select(F.col("avg_profitpar").alias("_pp"))

    def row(name: str, status: Column, failed: Column, value: Column, detail: str) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            status.alias("status"),
            failed.cast("bigint").alias("failed_rows"),
            value.cast("double").alias("metric_value"),
            F.lit(detail).alias("details"),
        )

    def check(name: str, detail: str) -> Column:
        return row(name, F.when(F.col(name) == 0, "PASS").otherwise("FAIL"), F.col(name), F.lit(None), detail)

    def metric(name: str, value: Column, detail: str) -> Column:
        return row(name, F.lit("INFO"), F.lit(None), value, detail)

    # Every part is a single-row aggregate, computed once and turned into its rows of the report.
    parts = [
        (over, check("no_overbooking", "stay dates and room types with more stayed nights than rooms")),
        (dup_ids, check("unique_booking_id", "booking ids that occur more than once")),
        (
            counts,
            check("checkout_after_checkin", "stayed bookings whose checkout is missing or not after check-in"),
            check("non_negative_gross", "bookings with negative gross room revenue"),
            check("stay_dates_within_season", "bookings starting before or ending after the season"),
            metric("cancellation_rate_pct", ratio("_cancelled", "_all", 2, 100), "cancelled bookings over all bookings"),
        ),
        (rev, metric("avg_review_score", F.when(F.col("_rn") > 0, ratio("_rs", "_rn", 2)), "mean review score on the 1 to 10 scale")),
        (
            total,
            metric(
                "profitpar_vs_target",
                F.round(F.col("_pp").cast("decimal(20,2)") - F.lit(target), 2),
                "ProfitPAR over the whole span less the target",
            ),
        ),
    ]
    return reduce(DataFrame.unionByName, [df.select(F.inline(F.array(*rows))) for df, *rows in parts])


# Days booked ahead of the stay night, as (label, first day, last day); the last is open-ended.
PACE_BUCKETS: tuple[tuple[str, int, int | None], ...] = (
    ("0-7", 0, 7),
    ("8-30", 8, 30),
    ("31-90", 31, 90),
    ("91+", 91, None),
)


def booking_pace(bookings: DataFrame, buckets=PACE_BUCKETS) -> DataFrame:
    """Stayed room nights and gross per stay month by how many days ahead of the night they were booked.

    Nights booked after the night itself (negative lead) form the bucket
    ``late``; a booking without a booking date forms ``unknown``.  Re-sent
    copies count once, and a booking that also has a cancelled row not at all.
    """
    per_night = settled_stays(bookings).select(
        "booking_date",
        share(money("gross_room_revenue"), F.datediff("checkout_date", "checkin_date")).alias("gross"),
        F.explode(F.sequence(F.col("checkin_date"), F.date_sub("checkout_date", 1))).alias("stay_date"),
    )
    ahead = F.datediff("stay_date", "booking_date")
    label = F.when(F.col("booking_date").isNull(), F.lit("unknown")).when(ahead < 0, F.lit("late"))
    for name, lo, hi in buckets:
        cond = ahead >= lo if hi is None else ahead.between(lo, hi)
        label = label.when(cond, F.lit(name))
    return per_night.groupBy(F.date_format("stay_date", "yyyy-MM").alias("stay_month"), label.alias("booked_ahead")).agg(
        F.count(F.lit(1)).alias("room_nights"), sum_shares("gross").alias("gross_room_revenue")
    )
