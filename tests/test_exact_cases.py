import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from seasight.operators import keys, quality
from seasight.plans import marts, stays
from seasight.tables import SNAPSHOT_COLUMNS

D = dt.date


def test_rules_small_cases(spark):
    rows = [("a", 0, -5.0, None, None), ("b", 0, 5.0, None, 5.0), ("c", 1, None, None, None)]
    rev = spark.createDataFrame(rows, "room_revenue_id string, rooms_sold int, gross_room_revenue double, listed_room_revenue double, net_room_revenue double")
    split = {r.room_revenue_id: (r.outcome, r.violations) for r in quality.quarantine_split(rev).collect()}
    assert split["a"] == ("clean", [])
    assert split["b"] == ("rejected", ["revenue_without_sales:gross_room_revenue", "revenue_without_sales:net_room_revenue"])
    assert split["c"] == ("clean", [])
    clamped = {r.room_revenue_id: r.gross_room_revenue for r in quality.clamp_negative_money(rev).collect()}
    assert clamped == {"a": Decimal("0.00"), "b": Decimal("5.00"), "c": None}
    inv = spark.createDataFrame([(1, 1, 212), (2, 1, 213), (3, 1, None)], "date_key int, room_type_id int, sellable_rooms int")
    assert [r.date_key for r in quality.rule_over_capacity(inv).collect()] == [2]


def test_keys_small_cases(spark):
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    chk = [keys.KeyCheck("k", parent)]
    assert [(r.orphan_value, r.row_count) for r in keys.fk_orphans(child, chk).collect()] == [(3, 2)]
    assert sorted((r.k for r in keys.fk_enforce(child, chk).collect()), key=lambda v: (v is not None, v)) == [None, 1]
    stored = spark.createDataFrame([(1, "old")], "id int, v string")
    batch = spark.createDataFrame([(1, "new"), (2, "x"), (2, "y")], "id int, v string")
    assert sorted(r.v for r in keys.new_rows(batch, stored, ("id",)).collect()) == ["x", "y"]


def _facts(spark):
    rev = spark.createDataFrame(
        [(20250601, 2, 300.0, 240.0), (20250601, 1, 200.0, 160.0), (20250603, 0, 0.0, 0.0), (20240601, 5, 1.0, 1.0)],
        "date_key int, rooms_sold int, gross_room_revenue double, net_room_revenue double",
    )
    cost = spark.createDataFrame(
        [(20250601, 1, 100.0), (20250601, 2, 50.0), (20250602, 1, 70.0), (20250604, 1, 30.0)],
        "date_key int, cost_category_id int, cost_amount double",
    )
    inv = spark.createDataFrame([(20250601, 1, 4), (20250601, 2, 2), (20250602, 1, 6)], "date_key int, room_type_id int, sellable_rooms int")
    return rev, cost, inv


def test_daily_profit_small_case(spark):
    rev, cost, inv = _facts(spark)
    got = {
        r.stay_date.day: (r.total_available_rooms, r.total_rooms_sold, float(r.net_profit), r.profit_margin_pct, r.profitpar, r.revpar, r.adr)
        for r in marts.mart_profitpar_daily(rev, cost, inv, D(2025, 6, 1), D(2025, 6, 5)).collect()
    }
    assert got == {
        1: (6, 3, 250.0, 62.5, 41.67, 66.67, 133.33),
        2: (6, 0, -70.0, 0.0, -11.67, 0.0, 0.0),
        3: (0, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
    }


def test_competitor_prices_small_case(spark):
    def t(h):
        return dt.datetime(2025, 5, 1, h)

    base = dict.fromkeys(SNAPSHOT_COLUMNS)
    rows = []
    for sid, hour, plat, hotel, room, cls, price, sold, rating in [
        ("s1", 1, "a", 2, "Deluxe King", "RT04", 100.0, None, "8.0"),
        ("s2", 2, "a", 2, "Deluxe King", "RT04", 120.0, None, "8.2"),
        ("s3", 2, "a", 2, "Deluxe Twin", "RT04", 141.0, None, "8.4"),
        ("s4", 2, "a", 6, None, None, None, "true", None),
        ("s5", 2, "b", 6, None, "RT01", 200.0, "false", None),
    ]:
        r = dict(base)
        r.update(
            snapshot_id=sid, snapshot_datetime=t(hour), checkin_date=D(2025, 6, 1), checkin_date_key=20250601,
            checkout_date=D(2025, 6, 2), search_los=1, source_platform=plat, hotel_id=hotel,
            competitor_hotel_name=f"H{hotel}", location_area="x", room_type_raw=room, mapped_room_type_id=cls,
            listed_price_vnd=price, discounted_price_vnd=price, is_sold_out=sold, rating_score=rating, scrape_status="success",
        )
        rows.append(tuple(r[c] for c in SNAPSHOT_COLUMNS))
    schema = (
        "snapshot_id string, snapshot_datetime timestamp, checkin_date date, checkin_date_key int, checkout_date date, "
        "search_los int, source_platform string, hotel_id int, competitor_hotel_name string, hotel_link string, "
        "location_area string, room_type_raw string, mapped_room_type_id string, listed_price_vnd double, "
        "discounted_price_vnd double, is_sold_out string, rating_score string, scrape_status string"
    )
    snaps = spark.createDataFrame(rows, schema)
    hotels = spark.createDataFrame([(2, 4), (6, 3)], "hotel_id int, star_rating int")
    latest = marts.latest_snapshots(snaps, hotels)
    assert sorted(r.snapshot_id for r in latest.collect()) == ["s2", "s3", "s4", "s5"]
    summary = {(r.source_platform, r.hotel_id): r for r in marts.mart_competitor_pricing_summary(latest).collect()}
    a2 = summary[("a", 2)]
    assert (a2.avg_discounted_price_vnd, a2.min_price_vnd, a2.max_price_vnd, a2.avg_rating) == (Decimal(131), Decimal("120.00"), Decimal("141.00"), Decimal("8.3"))
    assert summary[("a", 6)].avg_discounted_price_vnd is None and summary[("a", 6)].sold_out_count == 1
    assert summary[("b", 6)].avg_discounted_price_vnd == Decimal(200)
    market = marts.market_average_price(marts.mart_competitor_pricing_summary(latest))
    assert [r.market_avg_price_vnd for r in market.collect()] == [Decimal(166)]
    rev, cost, inv = _facts(spark)
    profit = marts.mart_profitpar_daily(rev, cost, inv, D(2025, 6, 1), D(2025, 6, 5))
    index = marts.mart_own_vs_market_price(market, profit).collect()[0]
    assert (index.own_adr, index.price_index) == (133.33, 80.32)


def test_shipped_daily_and_monthly_values(spark):
    inv = spark.createDataFrame([(20250601, 1, 214)], "date_key int, room_type_id int, sellable_rooms int")
    rev = spark.createDataFrame([(20250601, 190, 444070000.0, 383484200.0)], "date_key int, rooms_sold int, gross_room_revenue double, net_room_revenue double")
    cats = spark.createDataFrame([(1, "Engineering"), (8, "Sales & Marketing")], "cost_category_id int, department string")
    cost = spark.createDataFrame([(20250601, 1, 240031438.0), (20250601, 8, 5859081.0)], "date_key int, cost_category_id int, cost_amount double")
    dist = spark.createDataFrame([(20250601, Decimal("18671000.00"))], "date_key int, promotion_cost decimal(25,2)")
    day = stays.daily_kpis_vs_target(inv, rev, cost, cats, dist).collect()[0]
    assert day.net_room_revenue == Decimal("383484200.00")
    assert day.profit_after_distribution == Decimal("118922681.00")
    assert (day.occupancy_rate_pct, day.adr, day.revpar, day.profitpar, day.gap_to_target_profitpar) == (
        88.79, 2337210.53, 2075093.46, 555713.46, 209286.54,
    )
    months = [
        (D(2025, 6, 1), 6420, 5502, "12001780000", "2771283139"),
        (D(2025, 7, 1), 6634, 6083, "15424630000", "5027659627"),
        (D(2025, 8, 1), 6634, 5700, "12802830000", "3031843742"),
    ]
    daily = spark.createDataFrame(
        [(d, a, s, Decimal(g), Decimal(p)) for d, a, s, g, p in months],
        "stay_date date, rooms_available bigint, rooms_sold bigint, gross_room_revenue decimal(25,2), profit_after_distribution decimal(25,2)",
    )
    got = {r.month_number: (r.avg_occupancy_rate_pct, r.avg_adr, r.avg_revpar, r.avg_profitpar) for r in stays.monthly_kpis(daily).collect()}
    assert got["2025-06"] == (85.70, 2181349.0, 1869436.0, 431664.0)
    assert got["2025-07"] == (91.69, 2535695.0, 2325087.0, 757862.0)
    assert got["2025-08"] == (85.92, 2246111.0, 1929881.0, 457016.0)
    assert got["TOTAL"] == (87.79, 2327408.0, 2043338.0, 550121.0)


def test_hotel_small_cases(spark):
    from seasight.operators import hotels

    dim = spark.createDataFrame([(1, "Own Hotel"), (289, "Last Known")], "hotel_id int, hotel_name string")
    names = spark.createDataFrame([("Novotel Sala",)], "competitor_hotel_name string")
    assert hotels.resolve_hotels(names, dim).collect()[0].hotel_id == 3
    sightings = spark.createDataFrame(
        [("x1", dt.datetime(2026, 5, 1, 1), " New Inn "), ("x2", dt.datetime(2026, 5, 1, 2), "new inn")],
        "snapshot_id string, snapshot_datetime timestamp, competitor_hotel_name string",
    )
    new = hotels.register_hotels(sightings, dim).collect()
    assert [(r.hotel_id, r.hotel_name) for r in new] == [(290, "New Inn")]


def test_empty_parent_skips_its_key_check(spark):
    import pytest

    from seasight.plans import load
    from seasight.tables import SPECS

    wh = load.new_warehouse(spark, "emptyparent")
    wh.ensure()
    wh.append("dim_room_type", spark.createDataFrame([], "room_type_id int, total_rooms int"), rows=-1)
    batch = spark.createDataFrame([(20250601, 99, 5), (20240101, 99, 5)], "date_key int, room_type_id int, sellable_rooms int")
    result = load.load_table(batch, SPECS["room_inventory_daily"], wh)
    # The room type check is skipped (empty parent); the calendar check still rejects the 2024 row.
    assert (result.inserted, result.rejected) == (1, 1)
    with pytest.raises(ValueError):
        load.load_table(batch, SPECS["room_inventory_daily"], wh, strict=True)
