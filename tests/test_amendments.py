import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from seasight.plans import amendments, load, stays
from seasight.tables import SCHEMAS


def _bookings(spark, rows):
    """Made-up bookings: id, status, check-in, nights, room type, gross revenue."""
    names = [f.name for f in SCHEMAS["bookings"].fields]
    given = [
        {
            "booking_id": i, "booking_status": status, "booking_date": checkin - dt.timedelta(days=20), "checkin_date": checkin,
            "checkout_date": checkin + dt.timedelta(days=n), "room_type_id": room, "channel_id": 1, "segment_id": 1, "gross_room_revenue": gross,
        }
        for i, status, checkin, n, room, gross in rows
    ]
    return spark.createDataFrame([tuple(g.get(c) for c in names) for g in given], SCHEMAS["bookings"])


def _cents(value):
    return Decimal(value.numerator * 100 / Decimal(value.denominator)).quantize(Decimal(1), ROUND_HALF_UP) / 100


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cancellations_correct_bookings_and_totals(spark):
    day, id_type = dt.date(2026, 5, 30), SCHEMAS["bookings"]["booking_id"].dataType.typeName()
    key = str if id_type == "string" else int
    stored = [(key(k), "confirmed" if k % 4 else "Checked_out ", day + dt.timedelta(days=k % 7), 1 + k % 8, k % 3 or None, 100.0 + k if k % 5 else None) for k in range(1, 60)]
    stored += [(key(70), None, day, 2, 1, 50.0), (None, "confirmed", day, 3, 1, 10.0), (key(80), "confirmed", dt.date(2026, 8, 3), 2, 1, 90.0)]
    gone = [(key(k), " cancelled", day, 1, 1, 5.0) for k in (3, 4, 5, 10, 15, 33, 70, 80, 500, 500)] + [(None, "CANCELLED", day, 1, 1, 7.0)]
    wh = load.new_warehouse(spark, "amendments_test")
    wh.append("bookings", _bookings(spark, stored))
    amendments.store_room_nights(wh)
    cancelled = _bookings(spark, gone)
    got = {(r.stay_date, r.room_type_id): tuple(r)[2:] for r in amendments.apply_cancellations(wh, cancelled).collect()}

    ids, want = {g[0] for g in gone} - {None}, defaultdict(lambda: [0, 0, Fraction(), Fraction()])
    for i, status, checkin, n, room, gross in stored:
        for k in range(n if status else 0):
            total, share = want[checkin + dt.timedelta(days=k), room], Fraction(int(gross or 0), n)
            for place, counts in ((0, True), (1, i in ids)):
                total[place] += counts
                total[2 + place] += share * counts
    assert got == {k: (a, b, _cents(c), _cents(d)) for k, (a, b, c, d) in want.items() if b}

    after = wh.read("bookings").checkpoint()
    assert after.count() == len(stored) + 2  # one of the two equal unknown bookings, and the one without an id
    assert {r[0] for r in after.where(stays.is_cancelled()).select("booking_id").collect()} == ids | {None}
    # August has no night left.
    assert _same(wh.read("room_nights"), stays.room_nights(after)) and wh.read("room_nights").where(F.month("stay_date") == 8).count() == 0
    assert amendments.apply_cancellations(wh, cancelled).count() == 0
    assert _same(wh.read("bookings"), after)
