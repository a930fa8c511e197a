import datetime as dt
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from seasight.operators import offers
from seasight.plans import snapshots as snap

# Made-up result pages for the test: card layout with a relative link, entities,
# a fallback rating and a sold-out card, and a nearby list with a priceless block.
CARD_PAGE = """<html><head><script>var price = "VND 9";</script><style>.price{}</style></head><body>
<div data-testid="property-card"><div data-testid="title">Sala   &amp;
 Spa</div><a data-testid="title-link" href="/hotel/vn/sala.html?aid=1&amp;x=2">See</a>
<div data-testid="review-score"><div>Scored 8.4</div><div>Very good</div></div>
<div data-testid="recommended-units"><div><h4>Deluxe Suite</h4></div></div>
<span data-testid="price-and-discounted-price">VND&nbsp;1,250,000</span></div>
<div data-testid="property-card"><a data-testid="title-link" href="https://x.test/h.html">See</a>
<div class="a3b8729ab1">9,25</div><span data-testid="price-and-discounted-price">Hết phòng</span></div>
<div data-testid="property-card"><div data-testid="title">Zero</div>
<div data-testid="review-score">10</div><span data-testid="price-and-discounted-price">0</span></div>
</body></html>"""

NEARBY_PAGE = """<html><body><section>
<div class="pdv__hotel"><div><h3 class="pdv__hotel--name">Hotel A</h3></div><div class="pdv__Price"><span>1.250.000 ₫</span></div></div>
<div class="pdv__hotel"><div><h3 class="pdv__hotel--name">Hotel B</h3></div></div>
<div class="pdv__hotel"><div><h3 class="pdv__hotel--name">Hotel C</h3></div><div class="pdv__price">Hết phòng</div></div>
</section></body></html>"""


def _pages(spark):
    rows = [
        (1, "booking", dt.date(2026, 6, 1), dt.date(2026, 6, 2), dt.datetime(2026, 5, 20, 1), "https://stays.example.test/s?x=1", CARD_PAGE),
        (2, "Tripviet.example", dt.date(2026, 6, 1), dt.date(2026, 6, 3), dt.datetime(2026, 5, 20, 2), "https://trip.example.test/k", NEARBY_PAGE),
        (3, "booking", dt.date(2026, 6, 1), dt.date(2026, 6, 2), dt.datetime(2026, 5, 20, 3), "https://stays.example.test/s", None),
        (4, "booking", dt.date(2026, 6, 1), dt.date(2026, 6, 2), dt.datetime(2026, 5, 20, 3), "https://stays.example.test/s", ""),
    ]
    schema = "page_id bigint, platform string, checkin_date date, checkout_date date, fetched_at timestamp, url string, html string"
    return spark.createDataFrame(rows, schema)


def test_card_fields(spark):
    got = offers.extract_offer_cards(_pages(spark)).orderBy("position").collect()
    assert [r.position for r in got] == [1, 2, 3]
    first, second, third = got
    assert first.hotel_name == "Sala & Spa"
    assert first.link == "/hotel/vn/sala.html?aid=1&x=2"
    assert first.room_text == "Deluxe Suite"
    assert first.rating_text == "Scored 8.4 Very good"
    assert first.price_text == "VND\xa01,250,000" or first.price_text == "VND 1,250,000"
    assert second.hotel_name == "Unknown" and second.rating_text == "9,25" and second.room_text is None
    assert third.rating_text == "10" and third.link is None


def test_nearby_takes_nearest_price(spark):
    got = offers.extract_offers_nearby(_pages(spark)).orderBy("position").collect()
    assert [r.hotel_name for r in got] == ["Hotel A", "Hotel B", "Hotel C"]
    assert got[0].price_text == "1.250.000 ₫"
    # Hotel B's block has no price: the section above holds Hotel A's first.
    assert got[1].price_text == "1.250.000 ₫"
    assert got[2].price_text == "Hết phòng"
    assert all(r.link is None and r.room_text is None for r in got)


def test_normalize_by_layout(spark):
    typed = snap.typed_offers(_pages(spark)).orderBy("page_id", "position").collect()
    card = [r for r in typed if r.page_id == 1]
    near = [r for r in typed if r.page_id == 2]
    assert card[0].price_vnd == Decimal("1250000.00") and card[0].is_sold_out is None
    assert card[0].rating == Decimal("8.4")
    assert card[0].typed_link == "https://stays.example.test/hotel/vn/sala.html"
    assert card[1].price_vnd is None and card[1].is_sold_out is True and card[1].rating == Decimal("9.3")
    assert card[2].price_vnd == Decimal("0.00") and card[2].is_sold_out is None and card[2].rating is None
    assert near[0].price_vnd == Decimal("1250000.00") and near[0].is_sold_out is False
    assert near[2].price_vnd is None and near[2].is_sold_out is True


def test_snapshot_ids_stable_and_distinct(spark):
    hotels = spark.createDataFrame([(1, "Own Hotel")], "hotel_id int, hotel_name string")
    typed = snap.typed_offers(_pages(spark))
    a = snap.build_snapshots(typed, hotels).select("snapshot_id").collect()
    b = snap.build_snapshots(typed.repartition(3), hotels).select("snapshot_id").collect()
    assert sorted(a) == sorted(b)
    assert len({r.snapshot_id for r in a}) == len(a) == 6


def test_extraction_on_odd_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/odd/result_pages.parquet")
    cards = offers.extract_offer_cards(pages)
    nearby = offers.extract_offers_nearby(pages)
    for df in (cards, nearby):
        rows = df.groupBy("page_id").agg(
            F.min("position").alias("lo"),
            F.max("position").alias("hi"),
            F.count(F.lit(1)).alias("n"),
        ).collect()
        assert all(r.lo == 1 and r.hi == r.n for r in rows)
    typed = snap.typed_offers(pages)
    assert typed.count() == cards.count() + nearby.count()


def test_distributed_extraction_equals_page_by_page(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/result_pages.parquet")
    want = set()
    for r in pages.select("page_id", "platform", "html").collect():
        if not r.html:
            continue
        if r.platform == offers.CARD_PLATFORM:
            found = offers.card_offers(r.html)
        elif r.platform == offers.NEARBY_PLATFORM:
            found = offers.nearby_offers(r.html)
        else:
            continue
        want.update((r.page_id, i, *o) for i, o in enumerate(found, start=1))
    got = offers.union_platforms(offers.extract_offer_cards(pages), offers.extract_offers_nearby(pages))
    rows = got.select("page_id", "position", "hotel_name", "link", "room_text", "rating_text", "price_text").collect()
    assert len(rows) == len(want)
    assert {tuple(r) for r in rows} == want


def test_pages_are_parsed_few_at_a_time():
    count, card = 2 * offers.PAGES_AT_ONCE + 1, offers.CARD_PLATFORM
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(count)), "platform": [card] * count, "html": [CARD_PAGE] * count})
    found = [b.column("page_id").to_pylist() for b in offers._extractor(card, offers.card_offers, ("page_id",))([pages])]
    assert [len(set(ids)) for ids in found] == [offers.PAGES_AT_ONCE, offers.PAGES_AT_ONCE, 1]
    assert sum(found, []) == [i for i in range(count) for _ in range(3)]
