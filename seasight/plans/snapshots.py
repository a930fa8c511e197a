"""From stored result pages to competitor price snapshots.

pages -> offers per layout -> union -> typed offers -> hotel ids (existing or
newly registered) -> 18-column snapshot rows with ids derived from
(page, position), so reruns and retried fetches are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasight.functions import classify_room, date_key
from seasight.operators import hotels as H
from seasight.operators import offers as O
from seasight.tables import SNAPSHOT_COLUMNS

DEFAULT_LOCATION = "Da Nang"
NEARBY_ROOM_CLASS = "RT01"


def snapshot_id(page_id, position):
    """A UUID-shaped text id that is a fixed function of (page, position)."""
    h = F.sha2(F.concat_ws(":", F.lit("offer"), page_id.cast("string"), position.cast("string")), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def typed_offers(pages: DataFrame) -> DataFrame:
    """Offers of both layouts, typed, carrying the page url."""
    raw = O.union_platforms(O.extract_offer_cards(pages, keep_url=True), O.extract_offers_nearby(pages, keep_url=True))
    return O.normalize_offers(raw)


def build_snapshots(offers: DataFrame, hotels: DataFrame, location_area: str = DEFAULT_LOCATION) -> DataFrame:
    """Snapshot rows from typed offers; ``hotels`` must already hold every name's id (see ``register_new_hotels``)."""
    resolved = H.resolve_names(offers, hotels, "hotel_name")
    room_class = F.when(F.col("platform") == O.CARD_PLATFORM, classify_room("room_text")).otherwise(
        F.lit(NEARBY_ROOM_CLASS)
    )
    cols = {
        "snapshot_id": snapshot_id(F.col("page_id"), F.col("position")),
        "snapshot_datetime": F.col("fetched_at"),
        "checkin_date": F.col("checkin_date"),
        "checkin_date_key": date_key("checkin_date"),
        "checkout_date": F.col("checkout_date"),
        "search_los": F.datediff("checkout_date", "checkin_date"),
        "source_platform": F.col("platform"),
        "hotel_id": F.col("hotel_id"),
        "competitor_hotel_name": F.col("hotel_name"),
        "hotel_link": F.col("typed_link"),
        "location_area": F.lit(location_area),
        "room_type_raw": F.col("room_text"),
        "mapped_room_type_id": room_class,
        "listed_price_vnd": F.col("price_vnd"),
        "discounted_price_vnd": F.col("price_vnd"),
        "is_sold_out": F.col("is_sold_out"),
        "rating_score": F.col("rating"),
        "scrape_status": F.lit("success"),
    }
    return resolved.select(*[cols[c].alias(c) for c in SNAPSHOT_COLUMNS])


def new_hotels_from_offers(offers: DataFrame, hotels: DataFrame) -> DataFrame:
    """Dimension rows for offer names that resolve to nothing, numbered by first sighting."""
    sightings = offers.select(
        F.col("hotel_name").alias("competitor_hotel_name"),
        F.col("fetched_at").alias("snapshot_datetime"),
        F.format_string("%020d:%010d", F.col("page_id"), F.col("position")).alias("snapshot_id"),
    )
    return H.register_hotels(sightings, hotels)
