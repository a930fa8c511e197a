"""Stored result pages into the warehouse, each page once: night by night only new ones are parsed."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasight.functions import utc_date
from seasight.operators.keys import new_rows
from seasight.plans import snapshots as snapshot_plan
from seasight.plans.load import Warehouse, load_table
from seasight.plans.nightly import refresh_marts
from seasight.session import shared_dir
from seasight.tables import SPECS

TAKEN = "parsed_pages"


@dataclass(frozen=True)
class PageRun:
    """What one intake of pages added."""

    pages_read: int
    snapshots_added: int
    hotels_added: int
    dates_changed: int


def take_in_pages(pages: DataFrame, warehouse: Warehouse) -> PageRun:
    """Parse the pages that no earlier run has taken in, store unseen hotels, then the pages' snapshots.

    The pages are noted in ``parsed_pages`` last.  A run that fails before that
    takes them in again the next time; hotels are then known by name and
    snapshots by id, so neither is stored twice.
    """
    spark, snapshots = warehouse.spark, SPECS["price_snapshots"]
    shared_dir(spark)
    taken = warehouse.read(TAKEN)
    if taken is not None:
        pages = pages.join(taken.select("page_id"), "page_id", "left_anti").select(*pages.columns)
    ids = pages.select("page_id").checkpoint()
    offers = snapshot_plan.typed_offers(pages).checkpoint()  # read several times below; pages are parsed once
    hotels = snapshot_plan.new_hotels_from_offers(offers, warehouse.read("dim_hotel")).checkpoint()
    warehouse.append("dim_hotel", hotels)
    built = snapshot_plan.build_snapshots(offers, warehouse.read("dim_hotel"))
    stored = warehouse.rows_like(snapshots, built)
    if stored is not None:
        built = new_rows(built, stored, snapshots.primary_key)
    built = built.checkpoint()
    result = load_table(built, snapshots, warehouse)
    if result.status == "error":
        raise RuntimeError(f"snapshots were not stored: {result.reason}")
    run = PageRun(ids.count(), result.inserted, hotels.count(), built.select("checkin_date").distinct().count())
    warehouse.append(TAKEN, ids.distinct().withColumn("taken_in_at", F.current_timestamp()))
    return run


def competitor_price_night(spark: SparkSession, pages: DataFrame, warehouse: Warehouse, run_date: dt.date) -> DataFrame:
    """Take in the new pages fetched by the end of ``run_date`` (UTC) and refresh the published price summary."""
    run = take_in_pages(pages.where(utc_date("fetched_at") <= F.lit(run_date)), warehouse)
    mart = refresh_marts(warehouse, ("mart_competitor_pricing_summary",)).first()
    row = (run_date, run.pages_read, run.snapshots_added, run.hotels_added, run.dates_changed, mart["row_count"])
    counts = "pages_read bigint, snapshots_added bigint, hotels_added bigint, dates_changed bigint, mart_rows bigint"
    return spark.createDataFrame([row], f"run_date date, {counts}")
