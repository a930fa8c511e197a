import pytest

from seasight import jobs
from seasight.plans import marts_sql
from tests.oracle import assert_same

CASES = [
    ("daily_totals", marts_sql.DAILY_TOTALS_SQL),
    ("mart_profitpar_daily", marts_sql.MART_PROFITPAR_DAILY_SQL),
    ("mart_cost_analysis_daily", marts_sql.MART_COST_ANALYSIS_DAILY_SQL),
    ("latest_snapshots", marts_sql.LATEST_SNAPSHOTS_SQL),
    ("mart_competitor_pricing_summary", marts_sql.MART_COMPETITOR_PRICING_SUMMARY_SQL),
    ("market_average_price", marts_sql.MARKET_AVERAGE_PRICE_SQL),
    ("market_average_price_excl_own", marts_sql.MARKET_AVERAGE_PRICE_EXCL_OWN_SQL),
    ("mart_own_vs_market_price", marts_sql.MART_OWN_VS_MARKET_PRICE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_mart_matches_reference_sql(spark, sf_small, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_mart_on_odd_rows(spark, data_dir, name, sql):
    base = f"{data_dir}/odd"
    assert_same(getattr(jobs, name)(spark, base), base, sql)
