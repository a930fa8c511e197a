"""Reports for revenue management: segments, promotions, returning guests, reconciliation, price position and demand.

Facts are summed before they meet another table, and copies of a row that was
sent twice are dropped where a report says so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasight.functions import classify_room, key_to_date, money, ratio, sum_shares, trim_ws, utc_date
from seasight.operators.calendar import DEFAULT_FIRST, DEFAULT_LAST
from seasight.operators.hotels import OWN_HOTEL_ID, nfc
from seasight.plans.stays import DEC, nights, room_nights, sellable_inventory, settled_stays

DEFAULT_FORECAST_AS_OF = dt.date(2026, 5, 31)


def _total(column) -> F.Column:
    """An exact sum of money, 0 where there is none."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(DEC)


def _days(*bounds) -> list[F.Column]:
    return [F.lit(str(b)).cast("date") for b in bounds]


def revenue_by_segment_monthly(revenue: DataFrame, segments: DataFrame, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """Room nights, gross and average daily rate per stay month and guest segment; postings without a segment form a row."""
    day = key_to_date("date_key")
    sums = (
        revenue.where(day.between(*_days(first, last)))
        .groupBy(F.date_format(day, "yyyy-MM").alias("month"), "segment_id")
        .agg(F.coalesce(F.sum("rooms_sold"), F.lit(0)).alias("room_nights"), _total(money("gross_room_revenue")).alias("gross_room_revenue"))
    )
    return sums.join(segments.select("segment_id", "segment_name", "segment_group"), "segment_id", "left").select(
        "month", "segment_id", "segment_name", "segment_group", "room_nights", "gross_room_revenue",
        ratio("gross_room_revenue", "room_nights", 0).alias("adr"),
    )


def promotion_results(bookings: DataFrame, promotions: DataFrame, channels: DataFrame) -> DataFrame:
    """What each promotion brought and cost, and its stays outside its dates or through the wrong type of channel."""
    rules = promotions.select("promotion_id", "start_date", "end_date", "target_channel_type")
    target = F.col("target_channel_type")
    used = (
        settled_stays(bookings)
        .join(rules, "promotion_id")
        .join(channels.select("channel_id", "channel_type"), "channel_id", "left")
        .groupBy("promotion_id")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.sum(F.datediff("checkout_date", "checkin_date")).alias("room_nights"),
            F.sum(money("gross_room_revenue")).alias("gross"),
            F.sum(money("promotion_cost")).alias("cost"),
            F.count_if((F.col("checkin_date") < F.col("start_date")) | (F.col("checkin_date") > F.col("end_date"))).alias("outside_dates"),
            F.count_if((target != "All") & (F.col("channel_type") != target)).alias("wrong_channel"),
        )
    )

    def count(c: str) -> F.Column:
        return F.coalesce(c, F.lit(0)).cast("bigint").alias(c)

    gross, cost = (F.coalesce(c, F.lit(0)).cast(DEC) for c in ("gross", "cost"))
    return promotions.join(used, "promotion_id", "left").select(
        "promotion_id", "promotion_name", count("stays"), count("room_nights"),
        gross.alias("gross_room_revenue"), cost.alias("promotion_cost"), ratio(cost, gross, 2, 100).alias("cost_share_pct"),
        count("outside_dates"), count("wrong_channel"),
    )


def guest_return_cohorts(bookings: DataFrame) -> DataFrame:
    """How many guests of each first-stay month check in again, by months since then."""
    month = F.trunc("checkin_date", "month")
    # A guest has at most one entry per calendar month, so the sets stay small.
    guests = (
        settled_stays(bookings)
        .where("customer_id is not null")
        .groupBy("customer_id")
        .agg(F.min(month).alias("cohort"), F.collect_set(month).alias("months"))
        .select("cohort", F.explode("months").alias("month"))
    )
    later = F.months_between("month", "cohort").cast("int")
    active = guests.groupBy("cohort", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active_guests"))
    # Every guest is active in month 0; the window sees one row per cohort and month.
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("active_guests"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_guests", everyone).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_later", "cohort_guests", "active_guests",
        ratio("active_guests", "cohort_guests", 2, 100).alias("active_pct"),
    )


def revenue_reconciliation(revenue: DataFrame, bookings: DataFrame) -> DataFrame:
    """Rooms and gross of the daily postings against what the bookings imply, per stay date and room type."""
    keys = ["stay_date", "room_type_id"]
    posted = revenue.dropDuplicates(["room_revenue_id"]).groupBy(key_to_date("date_key").alias("stay_date"), "room_type_id").agg(
        F.sum("rooms_sold").alias("posted_rooms"), F.sum(money("gross_room_revenue")).alias("posted_gross")
    )
    booked = nights(settled_stays(bookings), ("gross_room_revenue",)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("booked_rooms"), sum_shares("gross_room_revenue").alias("booked_gross")
    )
    # Stacked instead of joined: grouping treats missing keys as equal.
    both = posted.unionByName(booked, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("posted_rooms", "booked_rooms")],
        *[_total(c).alias(c) for c in ("posted_gross", "booked_gross")],
    )
    return both.select(
        *keys, "posted_rooms", "booked_rooms", (F.col("posted_rooms") - F.col("booked_rooms")).alias("rooms_difference"),
        "posted_gross", "booked_gross", (F.col("posted_gross") - F.col("booked_gross")).cast("decimal(26,2)").alias("gross_difference"),
    )


def newest_rooms(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot (time, id, price) per stay, normalised hotel name, platform and room text; unknown hotels are left out."""
    stay = ["checkin_date", "search_los"]
    newest = F.max(F.struct("snapshot_datetime", "snapshot_id", money("discounted_price_vnd").alias("price"))).alias("newest")
    rooms = snapshots.groupBy(*stay, "competitor_hotel_name", F.lower("source_platform").alias("platform"), "room_type_raw").agg(newest)
    named = rooms.withColumn("hotel_name", F.lower(trim_ws(nfc(F.col("competitor_hotel_name"))))).where("hotel_name != 'unknown'")
    return named.groupBy(*stay, "hotel_name", "platform", "room_type_raw").agg(F.max("newest").alias("newest"))


def rate_parity(snapshots: DataFrame) -> DataFrame:
    """Hotels offered on two or more platforms for the same stay: the cheapest platform and the gap to the dearest.

    Only the newest snapshot of a room counts, so a sold-out room hides its
    older price.  Names are normalised after a first reduction, on far fewer rows.
    """
    stay = ["checkin_date", "search_los"]
    offers = newest_rooms(snapshots).where("newest.price > 0")
    prices = offers.groupBy(*stay, "hotel_name", "platform").agg(F.min("newest.price").alias("price"))
    stays = prices.groupBy(*stay, "hotel_name").agg(
        F.count(F.lit(1)).alias("platform_count"),
        F.min(F.struct("price", "platform"))["platform"].alias("cheapest_platform"),
        F.min("price").alias("lowest_price_vnd"),
        F.max("price").alias("highest_price_vnd"),
    )
    gap = F.col("highest_price_vnd") - F.col("lowest_price_vnd")
    return stays.where("platform_count > 1").withColumn("gap_pct", ratio(gap, "lowest_price_vnd", 2, 100))


def own_price_position_by_room_class(room_types: DataFrame, bookings: DataFrame, latest: DataFrame, own_hotel_id: int = OWN_HOTEL_ID) -> DataFrame:
    """Own rack rate and booked daily rate per room type against the market's newest prices of the same room class."""
    price = F.col("discounted_price_vnd")
    market = (
        latest.where((price > 0) & (F.col("hotel_id").isNull() | (F.col("hotel_id") != own_hotel_id)))
        .groupBy("checkin_date", classify_room("room_type_raw").alias("room_class"))
        .agg(F.count(F.lit(1)).alias("market_offers"), F.round(F.sum(price) / F.count(price), 0).cast("decimal(15,0)").alias("market_avg_price_vnd"))
    )
    own = room_types.select("room_type_id", "room_type_name", classify_room("room_type_name").alias("room_class"), money("rack_rate_vnd").alias("rack_rate_vnd"))
    booked = room_nights(bookings).groupBy(F.col("stay_date").alias("checkin_date"), "room_type_id").agg(
        F.sum("gross_room_revenue").alias("gross"), F.sum("rooms_sold").alias("rooms")
    )

    def index(part: str) -> F.Column:
        known = F.col(part).isNotNull() & (F.col("market_avg_price_vnd") > 0)
        return F.when(known, ratio(F.col(part).cast("decimal(20,2)"), "market_avg_price_vnd", 2, 100))

    return (
        market.join(own, "room_class")
        .join(booked, ["checkin_date", "room_type_id"], "left")
        .withColumn("booked_adr", F.when(F.col("gross").isNotNull(), ratio("gross", "rooms", 2)))
        .select(
            "checkin_date", "room_type_id", "room_type_name", "room_class", "rack_rate_vnd", "booked_adr", "market_offers",
            "market_avg_price_vnd", index("rack_rate_vnd").alias("rack_index"), index("booked_adr").alias("adr_index"),
        )
    )


def stay_demand_forecast(revenue: DataFrame, as_of=DEFAULT_FORECAST_AS_OF, first=DEFAULT_FIRST, days: int = 92) -> DataFrame:
    """Rooms expected on each of the ``days`` stay dates after ``as_of``, with the rooms actually sold beside them.

    The forecast is the mean of the same calendar month in the history (of all
    of it, where that month is missing) times how much the weekday usually
    sells above or below its month.  Postings after ``as_of`` take no part.
    """
    begin, now = _days(first, as_of)
    sold = revenue.groupBy(key_to_date("date_key").alias("stay_date")).agg(F.sum("rooms_sold").alias("rooms"))
    # One row per date from here on.
    grid = revenue.sparkSession.range(1).select(F.explode(F.sequence(begin, F.date_add(now, days))).alias("stay_date"))
    daily = grid.join(sold, "stay_date", "left").select(
        "stay_date", F.coalesce("rooms", F.lit(0)).alias("actual_rooms"),
        F.when(F.col("stay_date") <= now, F.coalesce("rooms", F.lit(0))).alias("known"),
        F.month("stay_date").alias("month"), F.dayofweek("stay_date").alias("weekday"),
    )
    level = F.coalesce(F.avg("known").over(Window.partitionBy("month")), F.avg("known").over(Window.partitionBy()), F.lit(0.0))
    levelled = daily.withColumn("level", level)
    usual = F.when(F.col("known").isNotNull(), F.col("level"))
    weekday = Window.partitionBy("weekday")
    factor = F.coalesce(F.try_divide(F.sum("known").over(weekday), F.sum(usual).over(weekday)), F.lit(1.0))
    return (
        levelled.withColumn("forecast_rooms", F.greatest(F.col("level") * factor, F.lit(0.0)))
        .where(F.col("stay_date") > now)
        .select("stay_date", "forecast_rooms", "actual_rooms")
    )


def cancellation_lead_time(bookings: DataFrame, notices: DataFrame, channels: DataFrame) -> DataFrame:
    """How many days before arrival bookings are cancelled, per arrival month and channel.

    A cancellation is dated by its first dated notice; the quartiles are days
    that occur, the smallest that a quarter, half or three quarters don't exceed.
    """
    cancelled = bookings.where(F.upper(trim_ws(F.col("booking_status"))) == "CANCELLED").select("booking_id", "channel_id", "checkin_date").distinct()
    dated = notices.groupBy("booking_id").agg(F.min("cancellation_date").alias("cancelled_on"))
    days = F.datediff("checkin_date", "cancelled_on").alias("days")
    groups = cancelled.join(dated, "booking_id", "left").select(F.date_format("checkin_date", "yyyy-MM").alias("month"), "channel_id", days).groupBy("month", "channel_id")
    quartiles = {"p25_days_before": 0.25, "median_days_before": 0.5, "p75_days_before": 0.75}
    sums = groups.agg(
        F.count(F.lit(1)).alias("cancelled_bookings"),
        F.count_if(F.col("days").isNull()).alias("undated"),
        F.avg("days").alias("avg_days_before"),
        *[F.expr(f"percentile_disc({p}) within group (order by days)").cast("int").alias(name) for name, p in quartiles.items()],
    )
    return sums.join(channels.select("channel_id", "channel_name"), "channel_id", "left").select(
        "month", "channel_id", "channel_name", "cancelled_bookings", "undated", "avg_days_before", *quartiles
    )


def break_even_monthly(revenue: DataFrame, cost: DataFrame, categories: DataFrame, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """Room nights each month must sell to cover its fixed costs, at what a night leaves after variable costs, against those sold."""
    from_day, to_day = _days(first, last)
    month = F.date_format("day", "yyyy-MM").alias("month")
    every = revenue.sparkSession.range(1).select(F.explode(F.sequence(from_day, to_day)).alias("day")).select(month).distinct()
    fixed = cost.join(categories.select("cost_category_id", (F.col("is_fixed_cost") == 1).alias("fixed")), "cost_category_id")
    amount, is_fixed = money("cost_amount"), F.coalesce("fixed", F.lit(False))
    posted = revenue.select(key_to_date("date_key").alias("day"), F.col("rooms_sold").alias("nights"), money("net_room_revenue").alias("net"))
    spent = fixed.select(key_to_date("date_key").alias("day"), F.when(is_fixed, amount).alias("fixed"), F.when(~is_fixed, amount).alias("variable"))
    facts = posted.unionByName(spent, allowMissingColumns=True).where(F.col("day").between(from_day, to_day)).select(month, "nights", "net", "fixed", "variable")
    sums = facts.unionByName(every, allowMissingColumns=True).groupBy("month").agg(
        F.coalesce(F.sum("nights"), F.lit(0)).cast("bigint").alias("room_nights_sold"),
        _total("net").alias("net_room_revenue"),
        _total("fixed").alias("fixed_cost"),
        _total("variable").alias("variable_cost"),
    )
    sold, margin = F.col("room_nights_sold"), F.col("net_room_revenue") - F.col("variable_cost")
    # Nights times margin per night must reach the fixed cost; in whole cents, so that no division is rounded.
    needed, each = ((c * 100).cast("decimal(27,0)") for c in (F.greatest("fixed_cost", F.lit(0).cast(DEC)), margin))
    nights = F.call_function("div", needed * sold.cast("decimal(10,0)") + each - 1, each)
    return sums.select(
        "*",
        F.when(sold > 0, ratio(margin, sold, 0)).alias("margin_per_room_night"),
        F.when((sold > 0) & (margin > 0), nights).alias("break_even_room_nights"),
    ).withColumn("room_nights_above", sold - F.col("break_even_room_nights"))


def market_sold_out_dates(
    snapshots: DataFrame, bookings: DataFrame, room_types: DataFrame, inventory: DataFrame, own_hotel_id: int = OWN_HOTEL_ID
) -> DataFrame:
    """Per check-in date, the share of the market's rooms without an offer, beside the rooms that the own hotel has left."""
    market = newest_rooms(snapshots.where(F.col("hotel_id").isNull() | (F.col("hotel_id") != own_hotel_id)))
    offered = F.coalesce(F.col("newest.price") > 0, F.lit(False))
    seen = market.groupBy("checkin_date", "hotel_name").agg(F.count(F.lit(1)).alias("rooms"), F.count_if(~offered).alias("out")).groupBy("checkin_date").agg(
        F.count(F.lit(1)).alias("hotels_seen"), F.sum("rooms").alias("rooms_seen"), F.sum("out").alias("rooms_sold_out")
    )
    booked = nights(settled_stays(bookings), ()).groupBy(F.col("stay_date").alias("checkin_date")).agg(F.count(F.lit(1)).alias("booked"))
    left = sellable_inventory(room_types, inventory).groupBy(key_to_date("date_key").alias("checkin_date")).agg(F.sum("sellable_rooms").alias("sellable"))
    own = F.coalesce("booked", F.lit(0)).cast("bigint")
    return seen.join(booked, "checkin_date", "left").join(left, "checkin_date", "left").select(
        "checkin_date", "hotels_seen", "rooms_seen", "rooms_sold_out", ratio("rooms_sold_out", "rooms_seen", 2, 100).alias("sold_out_pct"),
        own.alias("own_rooms_booked"), (F.col("sellable") - own).alias("own_rooms_left"),
    )


def market_price_outlook(snapshots: DataFrame, as_of: dt.date = DEFAULT_FORECAST_AS_OF, days: int = 92, own_hotel_id: int = OWN_HOTEL_ID) -> DataFrame:
    """What a night at competing hotels is likely to cost on each of the ``days`` after ``as_of``, with the later median to compare.

    A date that was already searched by then is forecast at the median of its
    own prices; any other at the median of its weekday, or else of all prices.
    """
    price = F.col("discounted_price_vnd") / F.col("search_los")
    theirs = F.col("hotel_id").isNull() | (F.col("hotel_id") != own_hotel_id)
    known = utc_date("snapshot_datetime") <= F.lit(as_of)
    prices = (
        snapshots.where(theirs & (F.col("discounted_price_vnd") > 0) & (F.col("search_los") > 0) & ~F.isnan("discounted_price_vnd"))
        .dropDuplicates(["snapshot_id"])
        .select(F.col("checkin_date").alias("stay_date"), price.alias("price"), known.alias("known"))
    )
    middle = F.percentile_approx("price", F.lit(0.5), F.lit(10_000))
    history = prices.where("known")
    by_date = history.groupBy("stay_date").agg(middle.alias("own"))
    by_weekday = history.groupBy(F.dayofweek("stay_date").alias("weekday")).agg(middle.alias("usual"))
    overall = history.agg(middle.alias("overall")).first()["overall"]
    later = prices.where(~F.col("known")).groupBy("stay_date").agg(F.median("price").alias("actual_price_vnd"))
    ahead = snapshots.sparkSession.range(1, days + 1).select(F.date_add(F.lit(as_of), F.col("id").cast("int")).alias("stay_date"))
    return (
        ahead.withColumn("weekday", F.dayofweek("stay_date"))
        .join(by_date, "stay_date", "left")
        .join(by_weekday, "weekday", "left")
        .join(later, "stay_date", "left")
        .select("stay_date", F.coalesce("own", "usual", F.lit(overall).cast("double")).alias("forecast_price_vnd"), "actual_price_vnd")
    )


def load_history(runs: DataFrame) -> DataFrame:
    """Per table, when rows last arrived and how many are rejected, from the stored records of all load runs."""
    table = Window.partitionBy("table_name")  # one row per run and table
    ordered = runs.select(
        "*",
        F.row_number().over(table.orderBy(F.col("run_date").desc(), F.col("recorded_at").desc())).alias("age"),
        F.max(F.when(F.col("inserted") > 0, F.col("run_date"))).over(table).alias("last_inserted_on"),
    )
    latest, before = (F.max(F.when(F.col("age") == k, F.col("rejected"))) for k in (1, 2))
    return ordered.groupBy("table_name", "last_inserted_on").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "error").alias("failed_runs"),
        F.sum("inserted").alias("inserted"),
        F.count_if(F.col("last_inserted_on").isNull() | (F.col("run_date") > F.col("last_inserted_on"))).alias("idle_runs"),
        latest.alias("rejected"),
        (latest - F.coalesce(before, F.lit(0))).alias("rejected_added"),
    ).select("table_name", "runs", "failed_runs", "inserted", "last_inserted_on", "idle_runs", "rejected", "rejected_added")
