import pytest

from seasight import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
JOIN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

PLAIN_JOBS = [
    "daily_totals", "mart_profitpar_daily", "mart_cost_analysis_daily", "latest_snapshots",
    "mart_competitor_pricing_summary", "market_average_price", "mart_own_vs_market_price",
    "daily_kpis_vs_target", "monthly_kpis", "room_nights", "distribution_cost_daily", "sellable_inventory",
    "overbooked_nights", "qa_checks", "search_grid", "pending_searches", "collection_coverage",
    "approx_distinct_hotels_by_checkin", "approx_price_quantiles", "fk_orphans", "fk_enforce",
    "violation_samples", "quality_report", "resolve_hotels", "competitor_price_changes", "booking_pace",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_cartesian_and_no_python(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not [n for n in JOIN_NODES if n in plan], plan
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_python_only_in_page_extraction(spark, sf_small):
    plan = _plan(jobs.extract_offer_cards(spark, sf_small))
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(jobs.collection_coverage(spark, sf_small))
    assert "PushedFilters: [IsNotNull(scrape_status), EqualTo(scrape_status,success)]" in plan
    assert "ReadSchema: struct<snapshot_datetime:timestamp,checkin_date:date,source_platform:string,scrape_status:string>" in plan


@pytest.mark.parametrize("name", ["mart_profitpar_daily", "daily_kpis_vs_target", "mart_competitor_pricing_summary", "room_nights"])
def test_partition_count_changes_nothing(spark, sf_small, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = getattr(jobs, name)(spark, sf_small).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = getattr(jobs, name)(spark, sf_small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(repr, a)) == sorted(map(repr, b))
