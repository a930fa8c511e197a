import pytest

from seasight import jobs
from seasight.operators import quality_sql
from tests.oracle import assert_same

CASES = [
    ("drop_blank_rows", quality_sql.DROP_BLANK_ROWS_SQL),
    ("clamp_negative_money", quality_sql.CLAMP_NEGATIVE_MONEY_SQL),
    ("rule_revenue_without_sales", quality_sql.RULE_REVENUE_WITHOUT_SALES_SQL),
    ("rule_over_capacity", quality_sql.RULE_OVER_CAPACITY_SQL),
    ("quarantine_split", quality_sql.QUARANTINE_SPLIT_SQL),
    ("fk_orphans", quality_sql.FK_ORPHANS_SQL),
    ("fk_enforce", quality_sql.FK_ENFORCE_SQL),
    ("quality_report", quality_sql.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_on_odd_rows(spark, data_dir, name, sql):
    base = f"{data_dir}/odd"
    assert_same(getattr(jobs, name)(spark, base), base, sql)
