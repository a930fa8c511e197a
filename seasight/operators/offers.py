"""Offers from stored search-result pages: extraction, typing, room classes and union.

Extraction is the one step that runs Python on executors: pages stream to the
workers as Arrow batches (``mapInArrow``), each page is parsed once, and page
metadata is carried through by index, so no join back to the pages is needed.
Typing and classification are plain column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasight.functions import classify_room, digits, parse_rating, strip_query
from seasight.functions import html as H

PAGE_COLUMNS = ("page_id", "platform", "checkin_date", "checkout_date", "fetched_at")
OFFER_FIELDS = ("hotel_name", "link", "room_text", "rating_text", "price_text")
OFFER_SCHEMA = (
    "page_id bigint, position int, platform string, checkin_date date, checkout_date date, fetched_at timestamp, "
    "hotel_name string, link string, room_text string, rating_text string, price_text string"
)
CARD_PLATFORM = "booking"
NEARBY_PLATFORM = "Tripviet.example"
PAGES_AT_ONCE = 100


@dataclass(frozen=True)
class CardSelectors:
    """Where each field sits in a card-layout page (``data-testid`` values and class names)."""

    card: str = "property-card"
    title: str = "title"
    link: str = "title-link"
    units: str = "recommended-units"
    rating: str = "review-score"
    rating_fallback_class: str = "a3b8729ab1"
    price: str = "price-and-discounted-price"
    unknown_name: str = "Unknown"


@dataclass(frozen=True)
class NearbySelectors:
    """Where each field sits in a nearby-layout page."""

    name_class: str = "pdv__hotel--name"
    price_marker: str = "price"
    max_ancestors: int = 5


def card_offers(html: str, s: CardSelectors = CardSelectors()) -> list[tuple]:
    """(name, link, room, rating text, price text) for each result card of one card-layout page."""
    root = H.parse(html)
    out = []
    for card in (n for n in root.descendants() if n.get("data-testid") == s.card):
        title = H.first(card, H.by_testid(s.title))
        name = (title.text() if title is not None else None) or s.unknown_name
        a = H.first(card, H.by_testid(s.link, "a"))
        link = (a.get("href") or None) if a is not None else None
        units = H.first(card, H.by_testid(s.units, "div"))
        h4 = H.first(units, lambda n: n.tag == "h4") if units is not None else None
        rating = H.first(card, H.by_testid(s.rating))
        if rating is None:
            rating = H.first(card, H.has_class(s.rating_fallback_class, "div"))
        price = H.first(card, H.by_testid(s.price))
        out.append(
            (
                name,
                link,
                h4.text() if h4 is not None else None,
                rating.text() if rating is not None else None,
                price.text() if price is not None else None,
            )
        )
    return out


def nearby_offers(html: str, s: NearbySelectors = NearbySelectors()) -> list[tuple]:
    """(name, None, None, None, price text) for each hotel-name element of one nearby-layout page."""
    root = H.parse(html)
    out = []
    marker = s.price_marker.lower()
    for el in (n for n in root.descendants() if s.name_class in n.classes()):
        price = None
        block = el.parent
        for _ in range(s.max_ancestors):
            if block is None or block.tag == "#root":
                break
            price = H.first(block, lambda n: marker in (n.get("class") or "").lower())
            if price is not None:
                break
            block = block.parent
        out.append((el.text(), None, None, None, price.text() if price is not None else None))
    return out


def _few_pages(batches):
    """The same pages in small batches, so that a worker holds the texts and offers of few pages at a time."""
    for batch in batches:
        for start in range(0, len(batch), PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _extractor(platform: str, parse_page, carry: tuple[str, ...]):
    def run(batches):
        for batch in _few_pages(batches):
            html = batch.column("html").to_pylist()
            plat = batch.column("platform").to_pylist()
            idx, pos, fields = [], [], [[] for _ in OFFER_FIELDS]
            for i, (h, p) in enumerate(zip(html, plat)):
                if p != platform or not h:
                    continue
                for k, offer in enumerate(parse_page(h), start=1):
                    idx.append(i)
                    pos.append(k)
                    for f, v in zip(fields, offer):
                        f.append(v)
            take = pa.array(idx, type=pa.int64())
            cols = {c: batch.column(c).take(take) for c in carry}
            cols["position"] = pa.array(pos, type=pa.int32())
            for name, vals in zip(OFFER_FIELDS, fields):
                cols[name] = pa.array(vals, type=pa.string())
            yield pa.RecordBatch.from_pydict(cols)

    return run


def _extract(pages: DataFrame, platform: str, parse_page, keep_url: bool) -> DataFrame:
    carry = PAGE_COLUMNS + (("url",) if keep_url else ())
    src = pages.where(F.col("platform") == platform).select(*carry, "html")
    src = src.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    schema = OFFER_SCHEMA + (", url string" if keep_url else "")
    raw = src.mapInArrow(_extractor(platform, parse_page, carry), _arrow_order(schema, carry))
    cols = [c.split()[0] for c in schema.split(", ")]
    return raw.select(*cols)


def _arrow_order(schema: str, carry: tuple[str, ...]) -> str:
    """The schema in the order the Arrow batches are built: carried columns, position, fields."""
    parts = {c.split()[0]: c for c in schema.split(", ")}
    order = list(carry) + ["position", *OFFER_FIELDS]
    return ", ".join(parts[c] for c in order)


def extract_offer_cards(pages: DataFrame, keep_url: bool = False) -> DataFrame:
    """One raw offer per result card of the card-layout pages."""
    return _extract(pages, CARD_PLATFORM, card_offers, keep_url)


def extract_offers_nearby(pages: DataFrame, keep_url: bool = False) -> DataFrame:
    """One raw offer per hotel-name element of the nearby-layout pages."""
    return _extract(pages, NEARBY_PLATFORM, nearby_offers, keep_url)


def union_platforms(*offers: DataFrame) -> DataFrame:
    """Every platform's raw offers in one table, duplicates kept."""
    out = offers[0]
    for o in offers[1:]:
        out = out.unionByName(o)
    return out


def site_origin(url):
    """Scheme and host of a URL, such as ``https://example.test``."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)


def normalize_offers(offers: DataFrame, card_platform: str = CARD_PLATFORM) -> DataFrame:
    """Typed price, sold-out flag, decimal rating and absolute link without query string.

    ``offers`` must carry the page ``url`` (extract with ``keep_url=True``).
    Card pages: digits above 0 or equal to 0 give that price, no digits give
    a sold-out offer.  Nearby pages: only digits above 0 give a price; any
    other text is sold out.
    """
    # A text holding several numbers concatenates to a long digit run; one that
    # does not fit DECIMAL(15,2) becomes null rather than failing the job.
    d = digits("price_text").try_cast("decimal(38,0)")
    card = F.col("platform") == card_platform
    price = F.when(card, d).otherwise(F.when(d > 0, d)).try_cast("decimal(15,2)")
    sold_out = F.when(card, F.when(d.isNull(), F.lit(True))).otherwise(~F.coalesce(d > 0, F.lit(False)))
    link = F.when(F.col("link").startswith("/"), F.concat(site_origin(F.col("url")), F.col("link"))).otherwise(
        F.col("link")
    )
    return offers.select(
        "*",
        price.alias("price_vnd"),
        sold_out.alias("is_sold_out"),
        parse_rating("rating_text").alias("rating"),
        strip_query(link).alias("typed_link"),
    )


def classify_room_type(snapshots: DataFrame) -> DataFrame:
    """Room class of each snapshot's raw room text under the ordered keyword list."""
    return snapshots.select("snapshot_id", "room_type_raw", classify_room("room_type_raw").alias("room_class"))
