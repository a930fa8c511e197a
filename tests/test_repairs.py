"""Cases at the limits: long chains, large totals, odd pages, empty parents, failing writes."""

import pytest
from pyspark.sql import functions as F

from seasight.functions import html
from seasight.functions.money import ratio
from seasight.operators import keys
from seasight.operators.components import connected_components
from seasight.plans.load import LoadResult
from seasight.streaming import jobs as streams


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    apart = spark.createDataFrame([(501, 500), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(chain.unionByName(apart)).collect()}
    assert got == {i: 1 for i in range(1, 201)} | {500: 500, 501: 500}


def test_no_links_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_ratios_of_large_totals(spark):
    row = spark.sql("select cast(11000000000000000000 as decimal(25,2)) n, cast(4 as decimal(25,2)) d, cast(null as decimal(25,2)) x")
    got = row.select(ratio("n", "d", 2, 100).alias("big"), ratio("x", "d", 2).alias("none"), ratio("n", F.lit(0), 2).alias("zero")).first()
    assert tuple(got) == (2.75e20, 0.0, 0.0)


def test_stray_signs_in_pages_stay_in_their_text():
    assert html.parse("<p>Hotel <3 Beach</p>").text() == "Hotel <3 Beach"
    assert html.parse("<p>a<![foo[ y ]]>b</p>").text().split()[0] == "a"
    assert html.parse("<p>a<!-- x -->b</p>").text() == "a b"


def test_an_empty_parent_skips_its_key(spark):
    rows = spark.createDataFrame([(1,), (None,)], "room_type_id int")
    checks = [keys.KeyCheck("room_type_id", spark.createDataFrame([], "k int"))]
    assert keys.fk_orphans(rows, checks).count() == 0
    assert keys.fk_enforce(rows, checks).count() == 2


def test_a_failed_load_stops_the_stream():
    with pytest.raises(RuntimeError, match="disk full"):
        streams._stored(LoadResult("bookings", status="error", reason="disk full"))
