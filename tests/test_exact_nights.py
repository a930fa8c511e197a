"""Money split over nights adds up exactly, also where a day's sum ends on half a cent."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from seasight import jobs
from seasight.plans import stays

MEASURES = ("gross_room_revenue", "commission_amount", "promotion_cost")


def _cents(total: Fraction) -> Decimal:
    """Rounded half away from zero."""
    cents = (2 * abs(total) + 1) // 2
    return Decimal(cents if total >= 0 else -cents).scaleb(-2)


def _exact(rows, key):
    """Sums per stay date and ``key`` in fractions of a cent."""
    sums = defaultdict(lambda: dict.fromkeys(MEASURES))
    for r in rows:
        status = (r["booking_status"] or "CANCELLED").strip().upper()
        if status == "CANCELLED" or not r["checkout_date"] or r["checkout_date"] <= r["checkin_date"]:
            continue
        nights = (r["checkout_date"] - r["checkin_date"]).days
        for k in range(nights):
            group = sums[r["checkin_date"] + dt.timedelta(k), r[key]]
            for m in MEASURES:
                if r[m] is not None:
                    group[m] = (group[m] or 0) + Fraction(round(r[m] * 100), nights)
    return sums


def _booking(nights, gross, promotion, checkin=dt.date(2026, 5, 1)):
    return ("b", checkin, checkin + dt.timedelta(nights), 1, 1, 1, 0, "CONFIRMED", gross, 0.0, promotion)


def test_three_and_eight_nights_that_end_on_half_a_cent(spark):
    schema = (
        "booking_id string, checkin_date date, checkout_date date, room_type_id int, channel_id int, segment_id int, promotion_id int,"
        " booking_status string, gross_room_revenue double, commission_amount double, promotion_cost double"
    )
    # 100 / 3 three times and 0.04 / 8 once: 100.005; the negative day mirrors it.
    rows = [_booking(3, 100.0, -100.0)] * 3 + [_booking(8, 0.04, -0.04)]
    channels = spark.createDataFrame([(1,)], "channel_id int")
    day = stays.distribution_cost_daily(spark.createDataFrame(rows, schema), channels).where("date_key = 20260501").first()
    assert (day.gross_revenue_via_channel, day.promotion_cost, day.commission_amount) == (Decimal("100.01"), Decimal("-100.01"), Decimal("0.00"))
    totals = stays.room_nights(spark.createDataFrame(rows, schema)).where("stay_date = '2026-05-01'").first()
    assert (totals.gross_room_revenue, totals.net_room_revenue) == (Decimal("100.01"), Decimal("100.01"))


def test_every_day_and_channel_equals_exact_fractions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    bookings = spark.read.parquet(f"{folder}/bookings.parquet")
    exact = _exact(bookings.toPandas().astype(object).where(lambda d: d.notna(), None).to_dict("records"), "channel_id")
    got = jobs.distribution_cost_daily(spark, folder).collect()
    columns = dict(zip(("gross_revenue_via_channel", "commission_amount", "promotion_cost"), MEASURES))
    assert len(got) > 3000
    for row in got:
        for column, measure in columns.items():
            total = exact[row.stay_date, row.channel_id][measure]
            assert row[column] == (None if total is None else _cents(total)), (row.stay_date, row.channel_id, column)
