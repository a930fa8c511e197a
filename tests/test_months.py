"""Stored tables kept by month: loads read only the months that can hold their keys, marts are refreshed by month."""

import datetime as dt
import re

from pyspark.sql import functions as F

from seasight.plans import load, nightly
from seasight.tables import SPECS


def _load(spark, wh, folder, day=None):
    tables = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("dim_room_type", "dim_channel", "dim_promotion", "bookings")}
    if day:
        tables["bookings"] = tables["bookings"].where(day)
    return load.load_all(spark, tables, wh)[-1]


def test_a_later_load_reads_only_months_with_its_keys(spark, sf_small):
    wh, spec = load.new_warehouse(spark, "months"), SPECS["bookings"]
    _load(spark, wh, sf_small, "booking_date < '2026-05-01'")
    stored = wh.read("bookings").count()
    march = spark.read.parquet(f"{sf_small}/bookings.parquet").where("booking_date = '2026-03-10'")
    months = wh.months_holding(spec, march)
    assert months == [202603]
    plan = wh.read("bookings", months)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(stored_month" in plan and "202603" in plan
    # An amended booking is known by its key, also when its booking date has moved to another month.
    amended = march.limit(3).withColumn("booking_date", F.lit(dt.date(2026, 5, 2))).withColumn("booking_status", F.lit("CANCELLED"))
    fresh = march.limit(1).withColumn("booking_id", F.lit("made up for the test")).withColumn("room_type_id", F.lit(1))
    result = load.load_table(amended.unionByName(fresh), spec, wh)
    assert (result.inserted, result.skipped + result.rejected) == (1, amended.count()) and wh.read("bookings").count() == stored + 1


def test_few_stored_keys_go_to_the_rows_of_a_batch(spark, sf_small, monkeypatch):
    spec, joins = SPECS["price_snapshots"], []
    rows = spark.read.parquet(f"{sf_small}/price_snapshots.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for few in (load.FEW_KEYS, 10):
            monkeypatch.setattr(load, "FEW_KEYS", few)
            wh = load.new_warehouse(spark, "few")
            load.load_table(rows.where("snapshot_id < '2'"), spec, wh)
            append = wh.append

            def noted(table, df, *args, append=append, **kwargs):
                if table == spec.name:
                    joins.append(re.findall(r"(\w+Join) .*LeftOuter", df._jdf.queryExecution().executedPlan().toString()))
                append(table, df, *args, **kwargs)

            monkeypatch.setattr(wh, "append", noted)
            result = load.load_table(rows, spec, wh)
            assert result.skipped > 10 and result.inserted + result.skipped == wh.read(spec.name).count() == rows.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert joins == [["BroadcastHashJoin"], ["SortMergeJoin"]]


def test_keys_noted_with_short_hashes_stay_known(spark, sf_small, monkeypatch):
    wh = load.new_warehouse(spark, "short")
    with monkeypatch.context() as m:
        m.setattr(load, "key_code", lambda key, known=None: F.hash(*key).alias("code"))
        stored = _load(spark, wh, sf_small, "booking_date < '2026-05-01'").inserted
    result = _load(spark, wh, sf_small)
    assert result.skipped == stored and result.inserted > 0 and _load(spark, wh, sf_small).inserted == 0
    assert dict(wh.read("bookings_keys").dtypes)["code"] == "int"


def test_only_months_with_new_rows_are_rewritten(spark, sf_small):
    wh = load.new_warehouse(spark, "refresh")
    tables = {n: spark.read.parquet(f"{sf_small}/{n}.parquet") for n in nightly.MART_TABLES}
    dims = {n: spark.read.parquet(f"{sf_small}/{n}.parquet") for n in ("dim_room_type", "dim_channel", "dim_promotion")}
    late = F.col("date_key") == 20260315
    load.load_all(spark, dims | tables | {"room_revenue_daily": tables["room_revenue_daily"].where(~late)}, wh)
    first = {r.mart_name: r.months_written for r in nightly.refresh_marts(wh).collect()}
    files = set(wh.spark.table(wh.name("mart_profitpar_daily")).inputFiles())
    load.load_all(spark, {"room_revenue_daily": tables["room_revenue_daily"].where(late)}, wh)
    second = {r.mart_name: r.months_written for r in nightly.refresh_marts(wh).collect()}
    assert min(first.values()) > 5
    assert second == {m: int(m in ("mart_profitpar_daily", "mart_own_vs_market_price")) for m in nightly.MART_ORDER}
    assert all("stored_month=202603" in f for f in files ^ set(wh.spark.table(wh.name("mart_profitpar_daily")).inputFiles()))
    for name, mart in nightly.build_marts({t: wh.read(t) for t in nightly.MART_TABLES}).items():
        assert wh.read(name).exceptAll(mart).count() == 0 and wh.read(name).count() == mart.count(), name
    assert {r.months_written for r in nightly.refresh_marts(wh).collect()} == {0}
