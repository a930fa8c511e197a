import datetime as dt

from seasight import jobs
from seasight.operators import hotels


def _dim(spark):
    rows = [(-1, "Unknown Competitor"), (1, "Own Beach Hotel"), (2, "Alpha"), (7, "Beta Inn"), (9, " beta inn ")]
    return spark.createDataFrame(rows, "hotel_id int, hotel_name string")


def test_resolve_aliases_then_dimension(spark):
    names = spark.createDataFrame(
        [("Casala Resort",), ("Mường Thanh Grand",), ("  OWN beach hotel ",), ("Beta Inn",), ("Nowhere",), (None,)],
        "competitor_hotel_name string",
    )
    got = {r[0]: r[1] for r in hotels.resolve_hotels(names, _dim(spark)).collect()}
    assert got["Casala Resort"] == 3
    assert got["Mường Thanh Grand"] == 2
    assert got["  OWN beach hotel "] == 1
    assert got["Beta Inn"] == 9  # the later of two equal names wins
    assert got["Nowhere"] is None


def test_register_numbers_by_first_sighting(spark):
    t0 = dt.datetime(2026, 5, 1)
    rows = [
        ("b", t0 + dt.timedelta(hours=2), "New Place"),
        ("a", t0 + dt.timedelta(hours=1), " Other Spot "),
        ("c", t0 + dt.timedelta(hours=3), "new place"),
        ("d", t0, "Alpha"),
    ]
    sightings = spark.createDataFrame(rows, "snapshot_id string, snapshot_datetime timestamp, competitor_hotel_name string")
    new = hotels.register_hotels(sightings, _dim(spark)).orderBy("hotel_id").collect()
    assert [(r.hotel_id, r.hotel_name) for r in new] == [(10, "Other Spot"), (11, "New Place")]
    assert all(r.hotel_code == "AUTO_GEN" and r.data_source == "Scraper Auto-Discovery" for r in new)
    stored = _dim(spark).unionByName(spark.createDataFrame([(r.hotel_id, r.hotel_name) for r in new], "hotel_id int, hotel_name string"))
    assert hotels.register_hotels(sightings, stored).count() == 0


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_duplicate_groups_match_union_find(spark, sf_small):
    import unicodedata

    got = {r.hotel_id: (r.group_id, r.group_size) for r in jobs.hotel_duplicate_groups(spark, sf_small).collect()}
    dim = [r for r in spark.read.parquet(f"{sf_small}/dim_hotel.parquet").collect() if r.hotel_id != -1]
    nodes = {r.hotel_id for r in dim}
    by_key = {}
    for r in dim:
        by_key.setdefault(("n", unicodedata.normalize("NFC", r.hotel_name).strip().lower()), []).append(r.hotel_id)
    for r in spark.read.parquet(f"{sf_small}/price_snapshots.parquet").select("hotel_id", "hotel_link").distinct().collect():
        if r.hotel_link is None or r.hotel_id not in nodes:
            continue
        link = ("https://stays.example.test" + r.hotel_link) if r.hotel_link.startswith("/") else r.hotel_link
        by_key.setdefault(("l", link.split("?")[0]), []).append(r.hotel_id)
    edges = [(ids[0], i) for ids in by_key.values() for i in ids[1:]]
    comp = _components(nodes, edges)
    sizes = {}
    for n, c in comp.items():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in comp.items()}
