"""Jobs over one folder of stored tables: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is a folder holding one ``<table>.parquet`` per table.  These are the
entry points a scheduler or notebook calls; the logic lives in ``operators``
and ``plans``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasight.operators import calendar as cal
from seasight.operators import conform, hotels, keys, offers, quality, reviews
from seasight.operators.keys import KeyCheck
from seasight.operators import snapshots as snapshots_ops
from seasight.plans import coverage, load, marts, nightly, reports, stays
from seasight.plans import pages as page_plan
from seasight.plans import snapshots as snapshot_plan
from seasight.session import fresh_dir, shared_dir
from seasight.sources import warehouse
from seasight.tables import LOAD_ORDER, SPECS, Tables


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


# --- marts -------------------------------------------------------------------


def calendar(spark: SparkSession, base: str) -> DataFrame:
    """Date dimension spanning every real date of the revenue, cost, inventory and snapshot tables."""
    t = _t(spark, base)
    return cal.calendar_over(
        [t.room_revenue_daily.select("date_key"), t.room_inventory_daily.select("date_key"), t.room_cost_daily.select("date_key")],
        [t.price_snapshots.select("checkin_date")],
    )


def daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per date key: rooms sold, net and gross revenue, cost and sellable rooms, each table summed on its own."""
    t = _t(spark, base)
    return marts.daily_totals(t.room_revenue_daily, t.room_cost_daily, t.room_inventory_daily)


def mart_profitpar_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily net profit, margin, ProfitPAR, RevPAR and ADR per calendar date that has facts."""
    t = _t(spark, base)
    return marts.mart_profitpar_daily(t.room_revenue_daily, t.room_cost_daily, t.room_inventory_daily)


def mart_cost_analysis_daily(spark: SparkSession, base: str) -> DataFrame:
    """Cost facts labelled with stay date, category, department and fixed-cost flag."""
    t = _t(spark, base)
    return marts.mart_cost_analysis_daily(t.room_cost_daily, t.dim_cost_category)


def latest_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Newest competitor snapshot per check-in date, hotel name, platform and raw room, with star rating."""
    t = _t(spark, base)
    return marts.latest_snapshots(t.price_snapshots, t.dim_hotel)


def mart_competitor_pricing_summary(spark: SparkSession, base: str) -> DataFrame:
    """Price statistics per check-in date, platform, hotel and room class over the newest snapshots."""
    return marts.mart_competitor_pricing_summary(latest_snapshots(spark, base))


def market_average_price(spark: SparkSession, base: str) -> DataFrame:
    """Per check-in date, the unweighted mean of the groups' rounded average prices."""
    return marts.market_average_price(mart_competitor_pricing_summary(spark, base))


def market_average_price_excl_own(spark: SparkSession, base: str, own_hotel_id: int = marts.OWN_HOTEL_ID) -> DataFrame:
    """The market average price per check-in date without the own hotel's groups."""
    return marts.market_average_price(mart_competitor_pricing_summary(spark, base), exclude_hotel_id=own_hotel_id)


def mart_own_vs_market_price(spark: SparkSession, base: str) -> DataFrame:
    """Own ADR as a percentage of the market price, per market date."""
    return marts.mart_own_vs_market_price(market_average_price(spark, base), mart_profitpar_daily(spark, base))


# --- conforming ----------------------------------------------------------------


def conform_schema(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots with their warehouse types and the columns whose values failed to convert."""
    return conform.conform_snapshots(_t(spark, base).price_snapshots)


def normalize_flags(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot ids with the sold-out flag as a boolean."""
    return conform.normalize_flags(_t(spark, base).price_snapshots).select("snapshot_id", "is_sold_out")


def batch_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One snapshot row per id, chosen by an explicit order."""
    return snapshots_ops.batch_dedup(_t(spark, base).price_snapshots)


def store_snapshots_partitioned(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Store the snapshots partitioned by observation date (a fresh shared folder unless ``path`` is given)."""
    target = path or fresh_dir(spark, "snapshots")
    return warehouse.store_snapshots_partitioned(_t(spark, base).price_snapshots, target)


# --- stays and KPIs -----------------------------------------------------------


def booking_measures(spark: SparkSession, base: str) -> DataFrame:
    """Nights, lead time and contribution per booking row."""
    return stays.booking_measures(_t(spark, base).bookings)


def room_nights(spark: SparkSession, base: str) -> DataFrame:
    """Stayed bookings expanded to nights and totalled per stay date and booking keys."""
    return stays.room_nights(_t(spark, base).bookings)


def distribution_cost_daily(spark: SparkSession, base: str) -> DataFrame:
    """Rooms, gross, commission and promotion cost per stay date and channel."""
    t = _t(spark, base)
    return stays.distribution_cost_daily(t.bookings, t.dim_channel)


def sellable_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Rooms per calendar date and room type less out-of-order rooms."""
    t = _t(spark, base)
    return stays.sellable_inventory(t.dim_room_type, t.room_inventory_daily)


def overbooked_nights(spark: SparkSession, base: str) -> DataFrame:
    """Stay dates and room types where stayed nights exceed the rooms."""
    t = _t(spark, base)
    return stays.overbooked_nights(t.bookings, t.dim_room_type)


def daily_kpis_vs_target(spark: SparkSession, base: str) -> DataFrame:
    """Daily occupancy, gross ADR and RevPAR, profit after distribution and ProfitPAR against the target."""
    t = _t(spark, base)
    return stays.daily_kpis_vs_target(
        t.room_inventory_daily, t.room_revenue_daily, t.room_cost_daily, t.dim_cost_category,
        distribution_cost_daily(spark, base),
    )


def monthly_kpis(spark: SparkSession, base: str) -> DataFrame:
    """The daily KPIs by month plus a total, as ratios of sums."""
    return stays.monthly_kpis(daily_kpis_vs_target(spark, base))


def monthly_kpis_from_bookings(spark: SparkSession, base: str) -> DataFrame:
    """Monthly room nights, occupancy, ADR and RevPAR from stayed bookings against sellable rooms."""
    t = _t(spark, base)
    return stays.monthly_kpis_from_bookings(t.bookings, t.dim_room_type, t.room_inventory_daily)


def channel_contribution_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Nights, money, contribution and night share per stay month and channel."""
    return stays.channel_contribution_monthly(distribution_cost_daily(spark, base), _t(spark, base).dim_channel)


def review_score_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly review volume, mean on-scale score and reviews of known bookings."""
    t = _t(spark, base)
    return stays.review_score_by_month(t.guest_reviews, t.bookings)


def qa_checks(spark: SparkSession, base: str) -> DataFrame:
    """Five pass/fail checks and three metrics over bookings, reviews and the monthly KPIs."""
    t = _t(spark, base)
    return stays.qa_checks(t.bookings, t.guest_reviews, overbooked_nights(spark, base), monthly_kpis(spark, base))


# --- coverage -------------------------------------------------------------------


def search_grid(spark: SparkSession, base: str) -> DataFrame:
    """Expected searches of the chosen months with the days each was observed."""
    return coverage.search_grid(spark, _t(spark, base).price_snapshots)


def pending_searches(spark: SparkSession, base: str, as_of=coverage.DEFAULT_AS_OF) -> DataFrame:
    """Expected searches without a success on the as-of day."""
    return coverage.pending_searches(spark, _t(spark, base).price_snapshots, as_of)


def collected_dates(spark: SparkSession, base: str, as_of=coverage.DEFAULT_AS_OF) -> DataFrame:
    """Check-in dates per platform with a success on the as-of day."""
    return coverage.collected_dates(_t(spark, base).price_snapshots, as_of=as_of)


def snapshot_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot counts by status with totals and an ok/warning verdict."""
    return coverage.snapshot_status_summary(_t(spark, base).price_snapshots)


def collection_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per platform and check-in date: days with a success, first and last."""
    return coverage.collection_coverage(_t(spark, base).price_snapshots)


def approx_distinct_hotels_by_checkin(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct hotels per check-in date and platform."""
    return coverage.approx_distinct_hotels_by_checkin(_t(spark, base).price_snapshots)


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile price per check-in date and platform."""
    return coverage.approx_price_quantiles(_t(spark, base).price_snapshots)


# --- quality and key checks ------------------------------------------------------


def _revenue_checks(spark: SparkSession, base: str) -> list[KeyCheck]:
    """Foreign keys of the revenue postings against the calendar span and the stored dimensions."""
    t = _t(spark, base)
    return [
        KeyCheck("date_key", load.calendar_keys(spark)),
        KeyCheck("room_type_id", t.dim_room_type.select("room_type_id")),
        KeyCheck("channel_id", t.dim_channel.select("channel_id")),
        KeyCheck("promotion_id", t.dim_promotion.select("promotion_id")),
    ]


def drop_blank_rows(spark: SparkSession, base: str) -> DataFrame:
    """Inventory rows with at least one value."""
    return conform.drop_blank_rows(_t(spark, base).room_inventory_daily)


def clamp_negative_money(spark: SparkSession, base: str) -> DataFrame:
    """Revenue postings with negative money set to zero."""
    return quality.clamp_negative_money(_t(spark, base).room_revenue_daily)


def rule_revenue_without_sales(spark: SparkSession, base: str) -> DataFrame:
    """One finding per posting and revenue column claiming revenue on zero rooms sold."""
    return quality.rule_revenue_without_sales(_t(spark, base).room_revenue_daily)


def rule_over_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Inventory rows above the sellable-room cap."""
    return quality.rule_over_capacity(_t(spark, base).room_inventory_daily)


def quarantine_split(spark: SparkSession, base: str) -> DataFrame:
    """Each clamped posting as clean or rejected, with its violation tags."""
    return quality.quarantine_split(_t(spark, base).room_revenue_daily)


def fk_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Orphan key values of the revenue postings with the rows carrying each."""
    return keys.fk_orphans(_t(spark, base).room_revenue_daily, _revenue_checks(spark, base))


def fk_enforce(spark: SparkSession, base: str) -> DataFrame:
    """Revenue postings whose keys are null or known."""
    return keys.fk_enforce(_t(spark, base).room_revenue_daily, _revenue_checks(spark, base))


def violation_samples(spark: SparkSession, base: str, rows: int = 10, values: int = 5) -> DataFrame:
    """Alert samples: the smallest rejected posting ids and the smallest orphan values per key."""
    split = quarantine_split(spark, base)
    rejected = (
        split.where(F.col("outcome") == "rejected")
        .select("room_revenue_id")
        .distinct()
        .orderBy("room_revenue_id")
        .limit(rows)
        .select(
            F.lit("rejected_row").alias("kind"),
            F.lit("room_revenue_id").alias("column_name"),
            F.col("room_revenue_id").alias("sample"),
        )
    )
    ranked_rows = keys.smallest_per_group(rejected, "column_name", "sample", rows)
    orphans = keys.smallest_per_group(fk_orphans(spark, base), "column_name", "orphan_value", values).select(
        F.lit("orphan_value").alias("kind"),
        "column_name",
        F.col("orphan_value").cast("string").alias("sample"),
        "rank",
    )
    return ranked_rows.select("kind", "column_name", "sample", F.col("rank").cast("int")).unionByName(
        orphans.withColumn("rank", F.col("rank").cast("int"))
    )


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Offending rows per table, rule and column, without loading."""
    t = _t(spark, base)
    names = ("room_revenue_daily", "room_inventory_daily", "room_cost_daily", "bookings")
    return quality.quality_report({n: t[n] for n in names})


# --- loading ----------------------------------------------------------------------


def _inputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The registered landing tables present in ``base``."""
    found = {}
    for spec in LOAD_ORDER:
        try:
            found[spec.name] = _t(spark, base)[spec.name]
        except AnalysisException:
            continue
    return found


def _warehouse(spark: SparkSession, database: str | None, prefix: str = "warehouse") -> load.Warehouse:
    """The lasting warehouse of that name, or a fresh one."""
    return load.Warehouse(spark, database) if database else load.new_warehouse(spark, prefix)


def load_table(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Load the revenue postings, their dimensions first, into the named warehouse (or a fresh one)."""
    wh = _warehouse(spark, warehouse)
    inputs = _inputs(spark, base)
    dims = {n: inputs[n] for n in ("dim_room_type", "dim_channel", "dim_promotion") if n in inputs}
    load.load_all(spark, dims, wh)
    result = load.load_table(inputs["room_revenue_daily"], SPECS["room_revenue_daily"], wh)
    return load.results_frame(spark, [result])


def load_all(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Load every registered table present in ``base`` into the named warehouse (or a fresh one)."""
    return load.results_frame(spark, load.load_all(spark, _inputs(spark, base), _warehouse(spark, warehouse)))


def load_preview(spark: SparkSession, base: str) -> DataFrame:
    """What ``load_all`` would report for a fresh warehouse, writing nothing."""
    wh = load.Warehouse(spark, f"preview_{uuid.uuid4().hex[:10]}")
    return load.results_frame(spark, load.load_all(spark, _inputs(spark, base), wh, preview=True))


def load_summary(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Run ``load_all`` into the named warehouse (or a fresh one) and return (and store) the run's totals."""
    wh = _warehouse(spark, warehouse)
    results = load.load_all(spark, _inputs(spark, base), wh)
    return load.load_summary(spark, results, wh)


# --- offers, hotels and snapshots ------------------------------------------------


def _pages(spark: SparkSession, base: str) -> DataFrame:
    """The stored result pages, dealt out to all cores where they lie in few large files, as parsing takes long."""
    pages, cores = _t(spark, base).result_pages, spark.sparkContext.defaultParallelism
    return pages if pages.rdd.getNumPartitions() >= cores else pages.repartition(cores)


def extract_offer_cards(spark: SparkSession, base: str) -> DataFrame:
    """Raw offers from card-layout result pages."""
    return offers.extract_offer_cards(_pages(spark, base))


def extract_offers_nearby(spark: SparkSession, base: str) -> DataFrame:
    """Raw offers from nearby-list result pages."""
    return offers.extract_offers_nearby(_pages(spark, base))


def union_platforms(spark: SparkSession, base: str) -> DataFrame:
    """Raw offers of both layouts in one table."""
    pages = _pages(spark, base)
    return offers.union_platforms(offers.extract_offer_cards(pages), offers.extract_offers_nearby(pages))


def normalize_offers(spark: SparkSession, base: str) -> DataFrame:
    """Typed price, sold-out flag, rating and absolute link per offer."""
    typed = snapshot_plan.typed_offers(_pages(spark, base))
    return typed.select(
        "page_id", "position", "price_vnd", "is_sold_out", "rating", F.col("typed_link").alias("link")
    )


def classify_room_type(spark: SparkSession, base: str) -> DataFrame:
    """Room class of each snapshot's raw room text."""
    return offers.classify_room_type(_t(spark, base).price_snapshots)


def resolve_hotels(spark: SparkSession, base: str) -> DataFrame:
    """Hotel id (or null) per distinct scraped name."""
    t = _t(spark, base)
    return hotels.resolve_hotels(t.price_snapshots, t.dim_hotel)


def register_hotels(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """New dimension rows for scraped names that resolve to nothing; a named warehouse also stores them in its dimension."""
    t = _t(spark, base)
    if warehouse:
        return nightly.add_unknown_hotels(t.price_snapshots, load.Warehouse(spark, warehouse))
    return hotels.register_hotels(t.price_snapshots, t.dim_hotel)


def hotel_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of dimension rows denoting one property."""
    t = _t(spark, base)
    return hotels.hotel_duplicate_groups(t.dim_hotel, t.price_snapshots)


def _warehouse_with_hotels(spark: SparkSession, base: str) -> load.Warehouse:
    wh = load.new_warehouse(spark)
    wh.append("dim_hotel", _t(spark, base).dim_hotel)
    return wh


def build_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots built from the stored pages, with new hotels registered first; rows as built."""
    wh = _warehouse_with_hotels(spark, base)
    page_plan.take_in_pages(_pages(spark, base), wh)
    return wh.read("price_snapshots")


def snapshots_from_pages(spark: SparkSession, base: str) -> DataFrame:
    """The whole page-to-snapshot run: extract, type, resolve and register hotels, store; the stored snapshots."""
    return build_snapshots(spark, base)


# --- publishing and the nightly run ------------------------------------------------


def publish_marts(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Build the four marts over the stored tables and publish them in the named warehouse (or a fresh one)."""
    t = _t(spark, base)
    return nightly.publish_marts(nightly.mart_builders({n: t[n] for n in nightly.MART_TABLES}), _warehouse(spark, warehouse, "marts"))


def nightly_refresh(spark: SparkSession, base: str, warehouse: str | None = None, as_of=coverage.DEFAULT_AS_OF) -> DataFrame:
    """Report pending searches, load every landing table, add snapshots from stored pages, publish the marts."""
    t = _t(spark, base)
    pending = coverage.pending_searches(spark, t.price_snapshots, as_of).count()
    wh = _warehouse(spark, warehouse, "nightly")
    steps = nightly.nightly_refresh(spark, _inputs(spark, base), _pages(spark, base), wh, page_plan.take_in_pages)
    head = spark.createDataFrame([("pending_searches", pending, "ok")], "step string, row_count bigint, status string")
    return head.unionByName(steps)


def warehouse_nights(
    spark: SparkSession, base: str, warehouse: str | None = None, nights: tuple[dt.date, ...] = (dt.date(2026, 5, 20), dt.date(2026, 6, 20))
) -> DataFrame:
    """Run the nightly load and publication for each of ``nights`` on one warehouse; the load results of all."""
    wh, inputs = _warehouse(spark, warehouse, "nights"), _inputs(spark, base)
    return reduce(DataFrame.unionByName, [nightly.run_night(spark, inputs, wh, night) for night in nights])


def competitor_price_nights(
    spark: SparkSession, base: str, warehouse: str | None = None, nights: tuple[dt.date, ...] = (dt.date(2026, 5, 20), dt.date(2026, 6, 20))
) -> DataFrame:
    """Each night's new result pages as price snapshots on one warehouse, with the price summary refreshed; one row per night."""
    wh, pages = _warehouse(spark, warehouse, "prices"), _pages(spark, base)
    if not wh.exists("dim_hotel"):
        wh.append("dim_hotel", _t(spark, base).dim_hotel)
    return reduce(DataFrame.unionByName, [page_plan.competitor_price_night(spark, pages, wh, night) for night in nights])


def room_class_backfill(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Relabel the room classes of the warehouse's snapshots; a warehouse without any first stores those of ``base``."""
    wh = _warehouse(spark, warehouse, "rooms")
    if not wh.exists("price_snapshots"):
        wh.append("price_snapshots", _t(spark, base).price_snapshots, -1)
    return nightly.relabel_room_classes(wh)


# --- further reports ------------------------------------------------------------


def competitor_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Each competitor price move between consecutive observations of a search."""
    return marts.competitor_price_changes(_t(spark, base).price_snapshots)


def booking_pace(spark: SparkSession, base: str) -> DataFrame:
    """Stayed nights and gross per stay month by days booked ahead."""
    return stays.booking_pace(_t(spark, base).bookings)


def revenue_by_segment_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Room nights, gross and daily rate per stay month and guest segment."""
    t = _t(spark, base)
    return reports.revenue_by_segment_monthly(t.room_revenue_daily, t.dim_guest_segment)


def promotion_results(spark: SparkSession, base: str) -> DataFrame:
    """What each promotion brought and cost, and how often it was misused."""
    t = _t(spark, base)
    return reports.promotion_results(t.bookings, t.dim_promotion, t.dim_channel)


def guest_return_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Returning guests by month of their first stay and months since then."""
    return reports.guest_return_cohorts(_t(spark, base).bookings)


def revenue_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Posted against booked rooms and gross per stay date and room type."""
    t = _t(spark, base)
    return reports.revenue_reconciliation(t.room_revenue_daily, t.bookings)


def rate_parity(spark: SparkSession, base: str) -> DataFrame:
    """Hotels at different prices on different platforms for the same stay."""
    return reports.rate_parity(_t(spark, base).price_snapshots)


def own_price_position_by_room_class(spark: SparkSession, base: str) -> DataFrame:
    """Own rates per room type against the market's prices of the same room class."""
    t = _t(spark, base)
    return reports.own_price_position_by_room_class(t.dim_room_type, t.bookings, latest_snapshots(spark, base))


def stay_demand_forecast(spark: SparkSession, base: str, as_of=reports.DEFAULT_FORECAST_AS_OF) -> DataFrame:
    """Rooms expected on each of the 92 stay dates after the as-of day."""
    return reports.stay_demand_forecast(_t(spark, base).room_revenue_daily, as_of)


def review_text_contact_scrub(spark: SparkSession, base: str) -> DataFrame:
    """Guest reviews with phone numbers and e-mail addresses masked."""
    return reviews.mask_contacts(_t(spark, base).guest_reviews)


def cancellation_lead_time(spark: SparkSession, base: str) -> DataFrame:
    """Days between cancellation and arrival per arrival month and channel."""
    t = _t(spark, base)
    return reports.cancellation_lead_time(t.bookings, t.booking_cancellations, t.dim_channel)


def break_even_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Room nights needed to cover each month's fixed costs, against those sold."""
    t = _t(spark, base)
    return reports.break_even_monthly(t.room_revenue_daily, t.room_cost_daily, t.dim_cost_category)


def market_sold_out_dates(spark: SparkSession, base: str) -> DataFrame:
    """Share of the market's rooms that are sold out per check-in date, beside the own rooms left."""
    t = _t(spark, base)
    return reports.market_sold_out_dates(t.price_snapshots, t.bookings, t.dim_room_type, t.room_inventory_daily)


def market_price_outlook(spark: SparkSession, base: str, as_of=reports.DEFAULT_FORECAST_AS_OF) -> DataFrame:
    """Nightly price expected at competing hotels on each of the 92 stay dates after the as-of day."""
    return reports.market_price_outlook(_t(spark, base).price_snapshots, as_of)


def load_history(
    spark: SparkSession,
    base: str,
    warehouse: str | None = None,
    nights: tuple[dt.date, ...] = (dt.date(2026, 5, 20), dt.date(2026, 6, 20), dt.date(2026, 7, 20)),
) -> DataFrame:
    """What all stored load runs say about each table; a warehouse without any first runs the load for each of ``nights``."""
    wh, inputs = _warehouse(spark, warehouse, "history"), _inputs(spark, base)
    for night in () if wh.exists(nightly.RUNS) else nights:
        nightly.run_night(spark, inputs, wh, night)
    return reports.load_history(wh.read(nightly.RUNS))
