import tempfile

import pytest
from pyspark.sql import functions as F

from seasight.functions import utc_date
from seasight.plans import load, nightly
from seasight.sources import warehouse as store
from seasight.tables import Tables


def _tables(spark, base):
    t = Tables(spark, base)
    names = ("room_revenue_daily", "room_cost_daily", "room_inventory_daily", "price_snapshots", "dim_hotel", "dim_cost_category")
    return {n: t[n] for n in names}


def test_publish_refuses_to_replace_a_table_that_is_not_a_mart(spark, sf_small):
    wh = load.new_warehouse(spark, "pub")
    wh.append("mart_profitpar_daily", spark.createDataFrame([(1,)], "x int"))
    built = nightly.build_marts(_tables(spark, sf_small))
    with pytest.raises(ValueError):
        nightly.publish_marts(built, wh)
    assert wh.read("mart_profitpar_daily").columns == ["x"]
    counts = {r.mart_name: r.row_count for r in nightly.publish_marts(built, wh, replace_tables=True).collect()}
    assert counts["mart_profitpar_daily"] == built["mart_profitpar_daily"].count()
    # Publishing again replaces the published marts without being asked.
    again = {r.mart_name: r.row_count for r in nightly.publish_marts(built, wh).collect()}
    assert again == counts


def test_partitioned_snapshots_prune_and_rewrite(spark, sf_small):
    snaps = spark.read.parquet(f"{sf_small}/price_snapshots.parquet")
    path = tempfile.mkdtemp() + "/snapshots"
    first = store.store_snapshots_partitioned(snaps, path)
    assert first.count() == snaps.count()
    store.store_snapshots_partitioned(snaps, path)
    assert store.read_snapshots(spark, path).count() == snaps.count()
    lo, hi = "2026-03-01", "2026-03-31"
    part = store.read_snapshots(spark, path, lo, hi)
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    want = snaps.where(utc_date("snapshot_datetime").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))).count()
    assert part.count() == want


def test_nightly_refresh_loads_then_publishes(spark, sf_small):
    from seasight import jobs

    steps = {r.step: r for r in jobs.nightly_refresh(spark, sf_small).collect()}
    assert "pending_searches" in steps
    for name in ("dim_hotel", "room_revenue_daily", "bookings", "guest_reviews", "price_snapshots"):
        assert steps[f"load:{name}"].status == "ok"
    for mart in nightly.MART_ORDER:
        assert steps[f"publish:{mart}"].row_count > 0
    # Snapshots built from the stored pages were added on top of the loaded ones.
    assert steps["load:price_snapshots"].row_count > 0


def test_published_marts_equal_the_marts(spark, sf_small):
    from seasight import jobs

    wh = load.new_warehouse(spark, "pubeq")
    nightly.publish_marts(nightly.mart_builders(_tables(spark, sf_small)), wh)
    for name in nightly.MART_ORDER:
        a = wh.read(name)
        b = getattr(jobs, name)(spark, sf_small)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
