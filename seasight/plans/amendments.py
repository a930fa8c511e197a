"""Late cancellations: stored bookings and the room nights totalled from them are corrected in place.

Loads only ever add bookings with new keys, so a guest's cancellation after the
booking was stored would otherwise leave its nights in every total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasight.functions import sum_shares
from seasight.plans.load import Warehouse, stored_month
from seasight.plans.stays import DEC, is_cancelled, nights, room_nights
from seasight.session import shared_dir
from seasight.tables import SPECS

BOOKINGS, TOTALS = "bookings", "room_nights"


def store_room_nights(warehouse: Warehouse) -> None:
    """Total all stored bookings into the stored table of room nights, kept by month of stay."""
    warehouse.replace(TOTALS, room_nights(warehouse.read(BOOKINGS)), "stay_date")


def _in_house(bookings: DataFrame, first, last) -> DataFrame:
    """Bookings with a night from ``first`` to ``last``."""
    return bookings.where((F.col("checkin_date") <= F.lit(last)) & (F.col("checkout_date") > F.lit(first)))


def released_nights(bookings: DataFrame, ids: DataFrame) -> DataFrame:
    """Per stay date and room type that loses nights when ``ids`` are cancelled: all its nights so far, and those released."""
    marked = bookings.join(ids.withColumn("released", F.lit(True)), "booking_id", "left")
    per_night = nights(marked, ("gross_room_revenue",), ("released",)).withColumn("released_gross", F.when(F.col("released"), F.col("gross_room_revenue")))
    zero = F.lit(0).cast(DEC)
    return (
        per_night.groupBy("stay_date", "room_type_id")
        .agg(
            F.count(F.lit(1)).alias("rooms_before"),
            F.count("released").alias("rooms_released"),
            F.coalesce(sum_shares("gross_room_revenue"), zero).alias("gross_before"),
            F.coalesce(sum_shares("released_gross"), zero).alias("gross_released"),
        )
        .where("rooms_released > 0")
    )


def _correct_totals(warehouse: Warehouse, released: DataFrame, ids: DataFrame) -> None:
    """Total the months of ``released`` again, without the bookings in ``ids``."""
    if not warehouse.exists(TOTALS):
        return
    month = stored_month(released, "stay_date")
    spans = released.groupBy(month).agg(F.trunc(F.min("stay_date"), "month").alias("first"), F.last_day(F.max("stay_date")).alias("last")).collect()
    months = [s["stored_month"] for s in spans]
    left = _in_house(warehouse.read(BOOKINGS), min(s["first"] for s in spans), max(s["last"] for s in spans)).join(ids, "booking_id", "left_anti")
    totals = room_nights(left)
    totals = totals.where(stored_month(totals, "stay_date").isin(months)).checkpoint()
    remaining = {r[0] for r in totals.select(stored_month(totals, "stay_date")).distinct().collect()}
    if remaining == set(months):
        warehouse.replace_months(TOTALS, totals, "stay_date")
    else:  # A month without any night left has no rows that could take the place of its old ones.
        stored = warehouse.read(TOTALS)
        others = stored.where(~stored_month(stored, "stay_date").isin(months))
        warehouse.replace(TOTALS, others.unionByName(totals), "stay_date")


def apply_cancellations(warehouse: Warehouse, cancelled: DataFrame) -> DataFrame:
    """Mark the stored bookings that ``cancelled`` holds as cancelled, and take their nights out of the stored totals.

    ``cancelled`` has cancelled bookings with the columns of the stored ones.
    Those without a stored booking are added as they are, exact copies once; a
    missing id is no stored booking's id.  Only months that hold such bookings
    or their nights are written.  Totals are corrected before the bookings, so
    a run that fails in between can be repeated, and a repeated run changes
    nothing.  Returns the released nights and revenue per stay date and room type.
    """
    spec = SPECS[BOOKINGS]
    shared_dir(warehouse.spark)
    ids = cancelled.select("booking_id").where("booking_id is not null").distinct().checkpoint()
    near = warehouse.rows_like(spec, cancelled)
    stored_ids = near.select("booking_id").where("booking_id is not null")
    added = cancelled.select(near.columns).join(stored_ids, "booking_id", "left_anti").select(near.columns)
    added = added.subtract(near.where("booking_id is null")).checkpoint()

    hit = near.where(~is_cancelled()).join(ids, "booking_id", "left_semi").select(near.columns).checkpoint()
    first, last = hit.agg(F.min("checkin_date"), F.max("checkout_date")).first()
    bookings = warehouse.read(BOOKINGS)
    released = released_nights(_in_house(bookings, first, last) if first and last else bookings.limit(0), ids).checkpoint()
    if released.head(1):
        _correct_totals(warehouse, released, ids)
    if hit.head(1):
        by_month = warehouse.by_month(BOOKINGS)
        months = [r[0] for r in hit.select(stored_month(hit, spec.month_of)).distinct().collect()] if by_month else None
        rows = warehouse.read(BOOKINGS, months).join(ids.withColumn("_gone", F.lit(True)), "booking_id", "left")
        status = F.when(F.col("_gone") & ~is_cancelled(), "CANCELLED").otherwise(F.col("booking_status"))
        # Stored apart first, as the months are read from the files that they replace.
        rows = rows.withColumn("booking_status", status).select(near.columns).checkpoint()
        if by_month:
            warehouse.replace_months(BOOKINGS, rows, spec.month_of)
        else:
            warehouse.replace(BOOKINGS, rows)
    warehouse.append(BOOKINGS, added)
    return released
