import pytest

from seasight import jobs
from seasight.plans import coverage_sql, stays_sql
from tests.oracle import assert_same

CASES = [
    ("booking_measures", stays_sql.BOOKING_MEASURES_SQL),
    ("sellable_inventory", stays_sql.SELLABLE_INVENTORY_SQL),
    ("overbooked_nights", stays_sql.OVERBOOKED_NIGHTS_SQL),
    ("review_score_by_month", stays_sql.REVIEW_SCORE_BY_MONTH_SQL),
    ("collection_coverage", coverage_sql.COLLECTION_COVERAGE_SQL),
    ("snapshot_status_summary", coverage_sql.SNAPSHOT_STATUS_SUMMARY_SQL),
    ("search_grid", coverage_sql.SEARCH_GRID_SQL),
    ("collected_dates", coverage_sql.COLLECTED_DATES_SQL),
    ("pending_searches", coverage_sql.PENDING_SEARCHES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_on_odd_rows(spark, data_dir, name, sql):
    base = f"{data_dir}/odd"
    assert_same(getattr(jobs, name)(spark, base), base, sql)


MORE = [
    ("room_nights", stays_sql.ROOM_NIGHTS_SQL),
    ("distribution_cost_daily", stays_sql.DISTRIBUTION_COST_DAILY_SQL),
    ("daily_kpis_vs_target", stays_sql.DAILY_KPIS_VS_TARGET_SQL),
    ("monthly_kpis", stays_sql.MONTHLY_KPIS_SQL),
]


@pytest.mark.parametrize("name,sql", MORE, ids=[c[0] for c in MORE])
def test_derived_matches_reference_sql(spark, sf_small, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,sql", MORE, ids=[c[0] for c in MORE])
def test_derived_on_odd_rows(spark, data_dir, name, sql):
    base = f"{data_dir}/odd"
    assert_same(getattr(jobs, name)(spark, base), base, sql)
