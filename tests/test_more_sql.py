import pytest

from seasight import jobs
from seasight.operators import hotels_sql, quality_sql
from seasight.plans import stays_sql
from tests.oracle import assert_same

CASES = [
    ("channel_contribution_monthly", stays_sql.CHANNEL_CONTRIBUTION_MONTHLY_SQL),
    ("monthly_kpis_from_bookings", stays_sql.MONTHLY_KPIS_FROM_BOOKINGS_SQL),
    ("resolve_hotels", hotels_sql.RESOLVE_HOTELS_SQL),
    ("register_hotels", hotels_sql.REGISTER_HOTELS_SQL),
    ("violation_samples", quality_sql.VIOLATION_SAMPLES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_on_odd_rows(spark, data_dir, name, sql):
    base = f"{data_dir}/odd"
    assert_same(getattr(jobs, name)(spark, base), base, sql)


def test_qa_checks(spark, sf_small, data_dir):
    assert_same(jobs.qa_checks(spark, sf_small), sf_small, stays_sql.QA_CHECKS_SQL)
    assert_same(jobs.qa_checks(spark, f"{data_dir}/odd"), f"{data_dir}/odd", stays_sql.QA_CHECKS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_added_reports(spark, data_dir, folder):
    from seasight.plans import marts_sql

    base = f"{data_dir}/{folder}"
    assert_same(jobs.competitor_price_changes(spark, base), base, marts_sql.COMPETITOR_PRICE_CHANGES_SQL)
    assert_same(jobs.booking_pace(spark, base), base, stays_sql.BOOKING_PACE_SQL)
