import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from seasight.plans import load, marts
from seasight.streaming import jobs as streams


def _stage(spark, df, files):
    """Write ``df`` as ``files`` Parquet files and return their paths (the landing files to feed in)."""
    folder = tempfile.mkdtemp(prefix="landing-")
    df.repartition(files).write.mode("overwrite").parquet(folder)
    return sorted(os.path.join(folder, p) for p in os.listdir(folder) if p.endswith(".parquet"))


def _arrive(paths, inbox):
    for p in paths:
        os.link(p, os.path.join(inbox, os.path.basename(p)))


def test_daily_totals_stream_survives_restart(spark, sf_small):
    rev = spark.read.parquet(f"{sf_small}/room_revenue_daily.parquet")
    parts = _stage(spark, rev, 5)
    inbox, out, ck = tempfile.mkdtemp(), tempfile.mkdtemp() + "/out", tempfile.mkdtemp() + "/ck"
    _arrive(parts[:2], inbox)
    streams.stream_daily_totals(streams.landing_stream(spark, inbox, "room_revenue_daily", files_per_batch=1), out, ck)
    _arrive(parts[2:], inbox)
    streams.stream_daily_totals(streams.landing_stream(spark, inbox, "room_revenue_daily", files_per_batch=1), out, ck)
    got = spark.read.parquet(out)
    empty_cost = spark.read.parquet(f"{sf_small}/room_cost_daily.parquet").limit(0)
    empty_inv = spark.read.parquet(f"{sf_small}/room_inventory_daily.parquet").limit(0)
    want = marts.daily_totals(rev, empty_cost, empty_inv).select("date_key", "rooms_sold", "gross_revenue", "net_revenue")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_stream_replay_inserts_nothing(spark, sf_small):
    snaps = spark.read.parquet(f"{sf_small}/price_snapshots.parquet")
    parts = _stage(spark, snaps, 3)
    inbox, ck = tempfile.mkdtemp(), tempfile.mkdtemp() + "/ck"
    wh = load.new_warehouse(spark, "stream_test")
    _arrive(parts, inbox)
    streams.stream_ingest(streams.landing_stream(spark, inbox, "price_snapshots"), wh, "price_snapshots", ck)
    stored = wh.read("price_snapshots").count()
    # A fresh checkpoint replays every file: all keys are stored, so nothing is added.
    streams.stream_ingest(streams.landing_stream(spark, inbox, "price_snapshots"), wh, "price_snapshots", ck + "2")
    assert wh.read("price_snapshots").count() == stored
    assert wh.read("price_snapshots").select("snapshot_id").distinct().count() == snaps.select("snapshot_id").distinct().count()


def test_latest_snapshots_stream_merges_touched_dates(spark, sf_small):
    snaps = spark.read.parquet(f"{sf_small}/price_snapshots.parquet")
    hotels = spark.read.parquet(f"{sf_small}/dim_hotel.parquet")
    parts = _stage(spark, snaps, 6)
    inbox, out, ck = tempfile.mkdtemp(), tempfile.mkdtemp() + "/out", tempfile.mkdtemp() + "/ck"
    _arrive(parts[:3], inbox)
    streams.stream_latest_snapshots(streams.landing_stream(spark, inbox, "price_snapshots", files_per_batch=1), hotels, out, ck)
    _arrive(parts[3:], inbox)
    streams.stream_latest_snapshots(streams.landing_stream(spark, inbox, "price_snapshots", files_per_batch=2), hotels, out, ck)
    got = streams.read_latest_snapshots(spark, out)
    want = marts.latest_snapshots(snaps, hotels)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_latest_snapshots_without_dates_over_batches_and_compaction(spark, sf_small):
    snaps = spark.read.parquet(f"{sf_small}/price_snapshots.parquet").limit(3000)
    snaps = snaps.withColumn("checkin_date", F.when(F.hash("snapshot_id") % 3 != 0, F.col("checkin_date"))).checkpoint()
    hotels = spark.read.parquet(f"{sf_small}/dim_hotel.parquet")
    parts = _stage(spark, snaps, 3)
    inbox, out, ck = tempfile.mkdtemp(), tempfile.mkdtemp() + "/out", tempfile.mkdtemp() + "/ck"
    want = marts.latest_snapshots(snaps, hotels)
    assert want.where("checkin_date is null").count() > 0
    _arrive(parts[:1], inbox)
    streams.stream_latest_snapshots(streams.landing_stream(spark, inbox, "price_snapshots"), hotels, out, ck)
    first = {str(p) for p in Path(out).rglob("*.parquet")}
    _arrive(parts[1:], inbox)
    streams.stream_latest_snapshots(streams.landing_stream(spark, inbox, "price_snapshots"), hotels, out, ck)
    # A batch adds files and leaves the stored ones alone.
    assert first < {str(p) for p in Path(out).rglob("*.parquet")}
    assert spark.read.parquet(out).count() > want.count()
    for compacted in (False, True):
        assert not compacted or streams.compact_latest_snapshots(spark, out)
        got = streams.read_latest_snapshots(spark, out)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(out).count() == want.count() and streams.compact_latest_snapshots(spark, out) == []


def test_landing_folder_stream_routes_files_by_stem(spark, sf_small):
    from seasight.plans import load as load_plan

    inbox, ck = tempfile.mkdtemp(), tempfile.mkdtemp() + "/ck"
    staging = tempfile.mkdtemp()
    for name in ("dim_room_type", "dim_channel", "dim_promotion", "room_revenue_daily"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").coalesce(1).write.mode("overwrite").option("header", True).option(
            "ignoreLeadingWhiteSpace", False
        ).option("ignoreTrailingWhiteSpace", False).csv(f"{staging}/{name}")
        part = [p for p in os.listdir(f"{staging}/{name}") if p.endswith(".csv")][0]
        os.link(f"{staging}/{name}/{part}", os.path.join(inbox, f"{name}.csv"))
    with open(os.path.join(inbox, "notes.csv"), "w") as f:
        f.write("note\nnot a table\n")
    wh = load_plan.new_warehouse(spark, "landing_test")
    streams.stream_landing_folder(spark, inbox, wh, ck)
    revenue = spark.read.parquet(f"{sf_small}/room_revenue_daily.parquet")
    stored = wh.read("room_revenue_daily").count()
    assert 0 < stored <= revenue.count()
    assert wh.read("dim_channel").count() == spark.read.parquet(f"{sf_small}/dim_channel.parquet").count()
    logged = {r.path.rsplit("/", 1)[-1] for r in wh.read("landing_files").collect()}
    assert "notes.csv" not in logged and "room_revenue_daily.csv" in logged
    # A restart with the same checkpoint loads nothing again.
    streams.stream_landing_folder(spark, inbox, wh, ck)
    assert wh.read("room_revenue_daily").count() == stored
