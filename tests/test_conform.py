import pytest

from seasight import jobs
from seasight.operators import conform_sql
from tests.oracle import assert_same

CASES = [
    ("conform_schema", conform_sql.CONFORM_SCHEMA_SQL),
    ("normalize_flags", conform_sql.NORMALIZE_FLAGS_SQL),
    ("classify_room_type", conform_sql.CLASSIFY_ROOM_TYPE_SQL),
    ("batch_dedup", conform_sql.BATCH_DEDUP_SQL),
    ("calendar", conform_sql.CALENDAR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql):
    assert_same(getattr(jobs, name)(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_on_odd_rows(spark, data_dir, name, sql):
    base = f"{data_dir}/odd"
    assert_same(getattr(jobs, name)(spark, base), base, sql)
