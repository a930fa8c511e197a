"""Revenue management reports against reference SQL, and small exact cases where SQL can't state the result."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from seasight import jobs
from seasight.operators.reviews import mask_contacts
from seasight.plans import reports, reports_sql
from tests.oracle import assert_same

CASES = [
    ("revenue_by_segment_monthly", reports_sql.REVENUE_BY_SEGMENT_MONTHLY_SQL),
    ("promotion_results", reports_sql.PROMOTION_RESULTS_SQL),
    ("guest_return_cohorts", reports_sql.GUEST_RETURN_COHORTS_SQL),
    ("revenue_reconciliation", reports_sql.REVENUE_RECONCILIATION_SQL),
    ("rate_parity", reports_sql.RATE_PARITY_SQL),
    ("cancellation_lead_time", reports_sql.CANCELLATION_LEAD_TIME_SQL),
    ("break_even_monthly", reports_sql.BREAK_EVEN_MONTHLY_SQL),
    ("market_sold_out_dates", reports_sql.MARKET_SOLD_OUT_DATES_SQL),
    ("own_price_position_by_room_class", reports_sql.OWN_PRICE_POSITION_BY_ROOM_CLASS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, sql):
    base = f"{data_dir}/{folder}"
    assert_same(getattr(jobs, name)(spark, base), base, sql)


def _reviews(spark, texts):
    return spark.createDataFrame([("b", dt.date(2026, 1, 1), 9.0, None, t) for t in texts], "booking_id string, review_date date, score double, review_title string, review_content string")


def test_contact_details_are_masked(spark):
    # Made-up contact details.
    cases = {
        "write a.b@c.de or call +84 912-345-678!": ("write [email] or call [phone]!", 2),
        "a@b.co1@x.org, 0912345678+84912345678": ("[email][email], [phone][phone]", 4),
        "1.000.000.000 dong, room 012345678": ("1.000.000.000 dong, room [phone]", 1),
        "  01234567 x@y \n": ("  01234567 x@y \n", 0),
        "": ("", 0),
        "0" * 50_000: ("[phone]", 1),
        "a" * 50_000: ("a" * 50_000, 0),
    }
    got = [(r.review_content, r.masked_count) for r in mask_contacts(_reviews(spark, cases)).collect()]
    assert got == list(cases.values())
    assert mask_contacts(_reviews(spark, [None])).first()[3:] == (None, None, 0)


def test_masked_text_holds_nothing_to_mask(spark):
    pick = random.Random(7)
    texts = ["".join(pick.choices("0019+.-( )@ab", k=40)) for _ in range(20_000)]
    once = mask_contacts(_reviews(spark, texts))
    assert once.where("masked_count > 0").count() > 100
    assert mask_contacts(once.drop("masked_count")).where("masked_count > 0").collect() == []


def test_forecast_beats_the_mean_and_ignores_the_future(spark, sf_small):
    revenue = spark.read.parquet(f"{sf_small}/room_revenue_daily.parquet")
    rows = reports.stay_demand_forecast(revenue).orderBy("stay_date").collect()
    known = revenue.where(F.col("date_key").between(20250601, 20260531))
    mean = known.agg(F.sum("rooms_sold")).first()[0] / 365
    assert len(rows) == 92 and rows[0].stay_date == dt.date(2026, 6, 1)
    assert sum(abs(r.forecast_rooms - r.actual_rooms) for r in rows) < 0.75 * sum(abs(mean - r.actual_rooms) for r in rows)
    before = reports.stay_demand_forecast(revenue.where("date_key <= 20260531")).orderBy("stay_date").collect()
    assert [r.forecast_rooms for r in before] == [r.forecast_rooms for r in rows]
    assert {r.forecast_rooms for r in reports.stay_demand_forecast(revenue.limit(0)).collect()} == {0.0}


def test_price_outlook_beats_the_median_and_ignores_the_future(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    snapshots = spark.read.parquet(f"{base}/price_snapshots.parquet")
    as_of = reports.DEFAULT_FORECAST_AS_OF
    rows = jobs.market_price_outlook(spark, base).collect()
    past = snapshots.where(F.to_date("snapshot_datetime") <= F.lit(as_of))
    assert len(rows) == 92 and all(r.forecast_price_vnd > 0 for r in rows)
    assert {(r.stay_date, r.forecast_price_vnd) for r in reports.market_price_outlook(past, as_of).collect()} == {(r.stay_date, r.forecast_price_vnd) for r in rows}
    usual = past.where("(hotel_id is null or hotel_id != 1) and discounted_price_vnd > 0 and search_los > 0").agg(F.median(F.expr("discounted_price_vnd / search_los"))).first()[0]
    known = [r for r in rows if r.actual_price_vnd is not None]
    assert sum(abs(r.forecast_price_vnd - r.actual_price_vnd) for r in known) <= 0.75 * sum(abs(usual - r.actual_price_vnd) for r in known)
    assert {r.forecast_price_vnd for r in reports.market_price_outlook(snapshots.limit(0), as_of).collect()} == {None}


def test_load_history_of_several_runs(spark):
    # Made-up runs: a feed that stops, one that turns bad, one that never had rows.
    days = [dt.date(2026, 5, d) for d in (1, 2, 3)]
    counts = {"stops": [(5, 1, "ok"), (0, 1, "ok"), (0, 1, "error")], "bad": [(5, 0, "ok"), (4, 2, "ok"), (3, 9, "ok")], "never": [(0, 0, "ok")]}
    rows = [(day, name, *run, dt.datetime(2026, 6, day.day)) for name, runs in counts.items() for day, run in zip(days, runs)]
    got = reports.load_history(spark.createDataFrame(rows, "run_date date, table_name string, inserted long, rejected long, status string, recorded_at timestamp"))
    assert {tuple(r) for r in got.collect()} == {
        ("stops", 3, 1, 5, days[0], 2, 1, 0), ("bad", 3, 0, 12, days[2], 0, 9, 7), ("never", 1, 0, 0, None, 1, 0, 0)
    }
