"""Repeated nights on one lasting warehouse, and relabelling its snapshots."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from seasight import jobs
from seasight.functions import classify_room
from seasight.plans import load, nightly


def test_later_nights_add_only_what_is_new(spark, sf_small):
    name = f"nights_{uuid.uuid4().hex[:8]}"
    wh = load.Warehouse(spark, name)
    first = jobs.warehouse_nights(spark, sf_small, name, (dt.date(2026, 5, 20),)).collect()
    hotels = {r.hotel_id: r.hotel_name for r in wh.read("dim_hotel").collect()}
    rejected = {t: wh.read(t).count() for t in ("room_revenue_daily_quarantine",) if wh.exists(t)}
    later = jobs.warehouse_nights(spark, sf_small, name, (dt.date(2026, 6, 20), dt.date(2026, 6, 20))).collect()
    second, again = later[: len(first)], later[len(first) :]
    for r in first + later:
        assert r.rows_read == r.blank_rows + r.inserted + r.skipped + r.rejected and r.error is None
    assert sum(r.inserted for r in second) > 0 and sum(r.inserted for r in again) == 0
    for a, b in zip(first, second):
        assert wh.read(a.table_name).count() == a.inserted + b.inserted
    assert hotels.items() <= {r.hotel_id: r.hotel_name for r in wh.read("dim_hotel").collect()}.items()
    stored = wh.read("dim_hotel").count()
    new = jobs.register_hotels(spark, sf_small, name).count()
    assert wh.read("dim_hotel").count() == stored + new and jobs.register_hotels(spark, sf_small, name).count() == 0
    assert rejected and all(wh.read(t).count() == n for t, n in rejected.items())
    assert all(wh.read(m).count() > 0 for m in nightly.MART_ORDER)


def test_backfill_relabels_once(spark, sf_small):
    name = f"rooms_{uuid.uuid4().hex[:8]}"
    snapshots = spark.read.parquet(f"{sf_small}/price_snapshots.parquet")
    new = F.coalesce(classify_room("room_type_raw"), "mapped_room_type_id")
    want = snapshots.where(~new.eqNullSafe(F.col("mapped_room_type_id"))).count()
    assert want and jobs.room_class_backfill(spark, sf_small, name).agg(F.sum("rows_changed")).first()[0] == want
    stored = load.Warehouse(spark, name).read("price_snapshots")
    assert stored.exceptAll(snapshots.withColumn("mapped_room_type_id", new)).count() == 0 and stored.count() == snapshots.count()
    assert jobs.room_class_backfill(spark, sf_small, name).count() == 0


def test_a_failed_replacement_leaves_the_old_contents(spark):
    wh = load.new_warehouse(spark, "swap")
    wh.replace("t", spark.range(3))
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("broken")).cast("long")).alias("id"))
    try:
        wh.replace("t", broken)
    except Exception as error:
        assert "broken" in str(error)
    assert wh.read("t").count() == 3
    wh.replace("t", spark.range(7))
    assert wh.read("t").count() == 7
