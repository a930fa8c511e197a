"""Publishing the marts and the nightly run that ties collection, loading and marts together."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasight.functions import classify_room, utc_date
from seasight.operators import hotels
from seasight.plans import marts
from seasight.plans.load import RESULT_SCHEMA, LoadResult, Warehouse, load_all, results_frame, stored_month
from seasight.session import shared_dir
from seasight.tables import SPECS

MART_ORDER = (
    "mart_cost_analysis_daily",
    "mart_profitpar_daily",
    "mart_competitor_pricing_summary",
    "mart_own_vs_market_price",
)
RUNS = "load_runs"  # the results of every night, one row per table
MART_PROPERTY = "seasight.mart"
# For each mart, its date column and the tables whose new rows change it, always in the month of that date.
MART_MONTHS = {
    "mart_cost_analysis_daily": ("stay_date", ("room_cost_daily",)),
    "mart_profitpar_daily": ("stay_date", ("room_revenue_daily", "room_cost_daily", "room_inventory_daily")),
    "mart_competitor_pricing_summary": ("checkin_date", ("price_snapshots",)),
    "mart_own_vs_market_price": ("date", ("price_snapshots", "room_revenue_daily", "room_cost_daily", "room_inventory_daily")),
}
MART_TABLES = ("room_revenue_daily", "room_cost_daily", "room_inventory_daily", "price_snapshots", "dim_hotel", "dim_cost_category")


def build_marts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four marts over a set of tables, in dependency order."""
    t = tables
    profit = marts.mart_profitpar_daily(t["room_revenue_daily"], t["room_cost_daily"], t["room_inventory_daily"])
    summary = marts.mart_competitor_pricing_summary(marts.latest_snapshots(t["price_snapshots"], t["dim_hotel"]))
    return {
        "mart_cost_analysis_daily": marts.mart_cost_analysis_daily(t["room_cost_daily"], t["dim_cost_category"]),
        "mart_profitpar_daily": profit,
        "mart_competitor_pricing_summary": summary,
        "mart_own_vs_market_price": marts.mart_own_vs_market_price(marts.market_average_price(summary), profit),
    }


def mart_builders(tables: dict[str, DataFrame]) -> dict:
    """Functions building each mart from the tables and the marts published before it.

    The price index reads the published summary and profit marts, so the
    newest-snapshot ranking over all snapshots runs once per publication.
    """
    t = tables
    return {
        "mart_cost_analysis_daily": lambda pub: marts.mart_cost_analysis_daily(t["room_cost_daily"], t["dim_cost_category"]),
        "mart_profitpar_daily": lambda pub: marts.mart_profitpar_daily(
            t["room_revenue_daily"], t["room_cost_daily"], t["room_inventory_daily"]
        ),
        "mart_competitor_pricing_summary": lambda pub: marts.mart_competitor_pricing_summary(
            marts.latest_snapshots(t["price_snapshots"], t["dim_hotel"])
        ),
        "mart_own_vs_market_price": lambda pub: marts.mart_own_vs_market_price(
            marts.market_average_price(pub["mart_competitor_pricing_summary"]), pub["mart_profitpar_daily"]
        ),
    }


def _is_mart(warehouse: Warehouse, name: str) -> bool:
    props = warehouse.spark.sql(f"SHOW TBLPROPERTIES {warehouse.name(name)}").collect()
    return any(r["key"] == MART_PROPERTY and r["value"] == "true" for r in props)


def publish_marts(built: dict, warehouse: Warehouse, replace_tables: bool = False) -> DataFrame:
    """Store each mart as a table under its name, dependencies first; report rows read back.

    ``built`` maps mart names to DataFrames or to functions of the marts
    published so far (see ``mart_builders``).

    A mart replaces an earlier published mart.  A stored table of the same
    name that is not a mart is left alone and the job fails, unless
    ``replace_tables`` is set.
    """
    spark = warehouse.spark
    warehouse.ensure()
    for name in MART_ORDER:
        if warehouse.exists(name) and not _is_mart(warehouse, name) and not replace_tables:
            raise ValueError(f"{name} exists and is not a published mart; pass replace_tables=True to replace it")
    counts = []
    published: dict[str, DataFrame] = {}
    for name in MART_ORDER:
        mart = built[name](published) if callable(built[name]) else built[name]
        month_of = MART_MONTHS[name][0]
        warehouse.replace(name, mart, month_of if month_of in mart.columns else None)
        spark.sql(f"ALTER TABLE {warehouse.name(name)} SET TBLPROPERTIES ('{MART_PROPERTY}' = 'true')")
        published[name] = warehouse.read(name)
        counts.append((name, published[name].count()))
    return spark.createDataFrame(counts, "mart_name string, row_count bigint")


def unpublished_loads(warehouse: Warehouse, mart: str) -> list[tuple[str, int]]:
    """The appends that ``mart`` doesn't show yet, with the months each has touched."""
    parts = [warehouse.read(f"{source}_keys") for source in MART_MONTHS[mart][1]]
    parts = [p.select("load_id", "month") for p in parts if p is not None]
    if not parts:
        return []
    touched = reduce(DataFrame.unionByName, parts).distinct()
    published = warehouse.read("published_loads")
    if published is not None:
        touched = touched.join(published.where(F.col("mart_name") == mart), "load_id", "left_anti")
    return [(r["load_id"], r["month"]) for r in touched.collect()]


def refresh_marts(warehouse: Warehouse, names: tuple[str, ...] = MART_ORDER) -> DataFrame:
    """Bring the published marts up to date, rebuilding only the months that rows were added to since.

    Reads only those months of the stored tables.  A mart that isn't published
    yet is built whole.  Facts are only ever added and dimensions keep their
    labels, so other months can't have changed.  A run that fails before it
    notes its loads as published does these months again the next time.
    Returns each mart's rows and how many months were written.
    """
    spark, counts = warehouse.spark, []
    for name in names:
        month_of, sources = MART_MONTHS[name]
        loads = unpublished_loads(warehouse, name)
        whole = not warehouse.by_month(name)
        months = None if whole else sorted({month for _, month in loads})
        if whole or months:
            inputs = {t: warehouse.read(t, months if t in sources else None) for t in MART_TABLES}  # None where not stored
            mart = mart_builders(inputs)[name]({m: warehouse.read(m, months) for m in MART_ORDER})
            if whole:
                if warehouse.exists(name) and not _is_mart(warehouse, name):
                    raise ValueError(f"{name} exists and is not a published mart")
                warehouse.replace(name, mart, month_of)
                spark.sql(f"ALTER TABLE {warehouse.name(name)} SET TBLPROPERTIES ('{MART_PROPERTY}' = 'true')")
            else:
                warehouse.replace_months(name, mart, month_of)
            done = [(name, load) for load in {load for load, _ in loads}]
            if done:
                warehouse.append("published_loads", spark.createDataFrame(done, "mart_name string, load_id string"), len(done))
        counts.append((name, warehouse.read(name).count(), len({month for _, month in loads})))
    return spark.createDataFrame(counts, "mart_name string, row_count bigint, months_written bigint")


def nightly_refresh(spark: SparkSession, inputs: dict[str, DataFrame], pages: DataFrame | None, warehouse: Warehouse, take_in_pages=None) -> DataFrame:
    """Load every landing table, add snapshots from newly stored pages, then bring the published marts up to date.

    Returns one row per step outcome: the load results followed by each mart's row count.
    """
    results = load_all(spark, inputs, warehouse)
    if pages is not None and take_in_pages is not None:
        take_in_pages(pages, warehouse)
    published = refresh_marts(warehouse)
    loads = results_frame(spark, results).selectExpr("concat('load:', table_name) AS step", "inserted AS row_count", "status")
    marts_out = published.selectExpr("concat('publish:', mart_name) AS step", "row_count", "'ok' AS status")
    return loads.unionByName(marts_out)


def landed_by(inputs: dict[str, DataFrame], run_date: dt.date) -> dict[str, DataFrame]:
    """What the landing tables hold at the end of ``run_date`` (UTC): bookings, reviews and snapshots up to that day."""
    end = run_date + dt.timedelta(days=1)
    midnight = dt.datetime.combine(end, dt.time(), dt.timezone.utc)
    before = {"bookings": ("booking_date", end), "guest_reviews": ("review_date", end), "price_snapshots": ("snapshot_datetime", midnight)}
    return {name: df.where(F.col(before[name][0]) < F.lit(before[name][1])) if name in before else df for name, df in inputs.items()}


def add_unknown_hotels(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store a dimension row for every hotel name in ``snapshots`` that resolves to none; returns the new rows."""
    shared_dir(warehouse.spark)
    new = hotels.register_hotels(snapshots, warehouse.read("dim_hotel")).checkpoint()
    warehouse.append("dim_hotel", new)
    return new


def run_night(spark: SparkSession, inputs: dict[str, DataFrame], warehouse: Warehouse, run_date: dt.date) -> DataFrame:
    """Load what has landed by ``run_date`` into a lasting warehouse, register new hotels and publish the marts again.

    Only rows whose key is not stored yet are added, so a missed night is made
    up by the next one and a repeated night adds nothing.  Returns the load
    results with the run date and, for a failed write, its cause.
    """
    landed = landed_by(inputs, run_date)
    results = load_all(spark, {"dim_hotel": landed.pop("dim_hotel")}, warehouse)
    if warehouse.exists("dim_hotel"):
        added = add_unknown_hotels(landed["price_snapshots"], warehouse).count()
        results[0].rows_read += added
        results[0].inserted += added
    results += load_all(spark, landed, warehouse)
    refresh_marts(warehouse)
    report = night_report(spark, results, run_date)
    warehouse.append(RUNS, report.withColumn("recorded_at", F.current_timestamp()), len(results))
    return report


def night_report(spark: SparkSession, results: list[LoadResult], run_date: dt.date) -> DataFrame:
    rows = [(run_date, *r.row(), r.reason) for r in results]
    return spark.createDataFrame(rows, f"run_date date, {RESULT_SCHEMA}, error string")


def relabel_room_classes(warehouse: Warehouse, table: str = "price_snapshots") -> DataFrame:
    """Give stored snapshots the room class of today's keywords; returns the changed rows per observation month.

    Rows without room text keep their label, and months without changes are not rewritten.
    """
    shared_dir(warehouse.spark)
    stored = warehouse.read(table)
    old, new = F.col("mapped_room_type_id"), F.coalesce(classify_room("room_type_raw"), "mapped_room_type_id")
    changes = (
        stored.where(~old.eqNullSafe(new))
        .groupBy(F.date_format(utc_date("snapshot_datetime"), "yyyy-MM").alias("observed_month"), old.alias("old_class"), new.alias("new_class"))
        .agg(F.count(F.lit(1)).alias("rows_changed"))
        .checkpoint()
    )
    if changes.head(1) and warehouse.by_month(table):
        month_of = SPECS[table].month_of
        months = [r[0] for r in stored.where(~old.eqNullSafe(new)).select(stored_month(stored, month_of)).distinct().collect()]
        # Stored apart first, as the months are read from the files that they replace.
        relabelled = warehouse.read(table, months).withColumn("mapped_room_type_id", new).checkpoint()
        warehouse.replace_months(table, relabelled, month_of)
    elif changes.head(1):
        warehouse.replace(table, stored.withColumn("mapped_room_type_id", new))
    return changes
