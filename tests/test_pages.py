"""Result pages taken into a lasting warehouse: each page once, also after a failed night."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from seasight import jobs
from seasight.functions import utc_date
from seasight.plans import load, marts, pages
from seasight.plans import snapshots as snapshot_plan

NIGHTS = (dt.date(2026, 5, 20), dt.date(2026, 6, 20))


def test_nights_equal_one_run_over_all_pages(spark, sf_small, monkeypatch):
    name, parsed = f"pages_{uuid.uuid4().hex[:8]}", []
    whole = snapshot_plan.typed_offers
    monkeypatch.setattr(snapshot_plan, "typed_offers", lambda df: parsed.append({r.page_id for r in df.select("page_id").collect()}) or whole(df))
    rows = jobs.competitor_price_nights(spark, sf_small, name, NIGHTS).collect()
    stored = spark.read.parquet(f"{sf_small}/result_pages.parquet")
    due = stored.where(utc_date("fetched_at") <= F.lit(NIGHTS[1]))
    assert [r.run_date for r in rows] == list(NIGHTS) and sum(r.pages_read for r in rows) == due.count()
    assert not parsed[0] & parsed[1] and len(parsed[0] | parsed[1]) == due.count()

    wh = load.Warehouse(spark, name)
    kept = wh.read("price_snapshots").drop("hotel_id")
    once = load.new_warehouse(spark, "once")
    once.append("dim_hotel", spark.read.parquet(f"{sf_small}/dim_hotel.parquet"))
    pages.take_in_pages(due, once)
    single = once.read("price_snapshots").drop("hotel_id")
    assert kept.exceptAll(single).count() == 0 and single.exceptAll(kept).count() == 0 and kept.count() == sum(r.snapshots_added for r in rows)
    built = marts.mart_competitor_pricing_summary(marts.latest_snapshots(wh.read("price_snapshots"), wh.read("dim_hotel")))
    mart = wh.read("mart_competitor_pricing_summary")
    assert mart.exceptAll(built).count() == 0 and mart.count() == built.count() == rows[1].mart_rows

    again = jobs.competitor_price_nights(spark, sf_small, name, NIGHTS[1:]).first()
    assert tuple(again)[1:5] == (0, 0, 0, 0) and again.mart_rows == rows[1].mart_rows


def test_pages_of_a_failed_night_are_parsed_again_without_doubling(spark, sf_small, monkeypatch):
    wh = load.new_warehouse(spark, "failed")
    wh.append("dim_hotel", spark.read.parquet(f"{sf_small}/dim_hotel.parquet"))
    some = spark.read.parquet(f"{sf_small}/result_pages.parquet").where("page_id % 7 = 0")
    append = load.Warehouse.append
    with monkeypatch.context() as broken:
        # The night ends after its snapshots are stored, before its pages are noted.
        broken.setattr(load.Warehouse, "append", lambda self, table, *a, **k: 1 / 0 if table == pages.TAKEN else append(self, table, *a, **k))
        with pytest.raises(ZeroDivisionError):
            pages.take_in_pages(some, wh)
    stored, hotels = wh.read("price_snapshots").count(), wh.read("dim_hotel").count()
    run = pages.take_in_pages(some, wh)
    assert stored and (run.pages_read, run.snapshots_added, run.hotels_added, run.dates_changed) == (some.count(), 0, 0, 0)
    assert (wh.read("price_snapshots").count(), wh.read("dim_hotel").count()) == (stored, hotels)
    assert pages.take_in_pages(some, wh).pages_read == 0
