from pyspark.sql import functions as F

from seasight import jobs
from seasight.operators import keys, quality
from seasight.plans import load


def test_second_load_inserts_nothing(spark, sf_small):
    inputs = jobs._inputs(spark, sf_small)
    wh = load.new_warehouse(spark, "t")
    first = load.load_all(spark, inputs, wh)
    second = load.load_all(spark, inputs, wh)
    for a, b in zip(first, second):
        assert a.rows_read == a.blank_rows + a.inserted + a.skipped + a.rejected
        assert b.inserted == 0, b
        assert b.skipped + b.rejected == a.inserted + a.skipped + a.rejected


def test_preview_equals_live_and_writes_nothing(spark, sf_small):
    inputs = jobs._inputs(spark, sf_small)
    wh = load.new_warehouse(spark, "p")
    preview = [r.row() for r in load.load_all(spark, inputs, wh, preview=True)]
    assert not wh.exists("dim_hotel")
    live = [r.row() for r in load.load_all(spark, inputs, wh)]
    assert preview == live


def test_clamping_is_idempotent_and_keeps_rows(spark, sf_small):
    rev = spark.read.parquet(f"{sf_small}/room_revenue_daily.parquet")
    once = quality.clamp_negative_money(rev)
    twice = quality.clamp_negative_money(once)
    assert once.count() == rev.count()
    assert once.exceptAll(twice).count() == 0
    assert once.where(F.col("gross_room_revenue") < 0).count() == 0


def test_new_rows_laws(spark, sf_small):
    b = spark.read.parquet(f"{sf_small}/bookings.parquet")
    stored = b.where(F.upper(F.trim("booking_status")) == "CANCELLED")
    out = keys.new_rows(b, stored, ("booking_id",))
    skipped = b.join(stored.select("booking_id").distinct(), "booking_id", "left_semi")
    assert out.count() + skipped.count() == b.count()
    assert keys.new_rows(out, stored.unionByName(out), ("booking_id",)).count() == 0


def test_composite_key_nulls_match(spark):
    stored = spark.createDataFrame([("b1", None), ("b2", "2026-01-01")], "booking_id string, review_date string")
    batch = spark.createDataFrame([("b1", None), ("b2", None), ("b3", None)], "booking_id string, review_date string")
    got = sorted(r.booking_id for r in keys.new_rows(batch, stored, ("booking_id", "review_date")).collect())
    assert got == ["b2", "b3"]
