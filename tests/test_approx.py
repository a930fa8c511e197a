import math

from pyspark.sql import functions as F

from seasight import jobs
from seasight.functions import norm_name


def test_distinct_hotels_within_bound(spark, sf_small):
    got = jobs.approx_distinct_hotels_by_checkin(spark, sf_small)
    s = spark.read.parquet(f"{sf_small}/price_snapshots.parquet")
    exact = s.groupBy("checkin_date", F.lower("source_platform").alias("platform")).agg(
        F.count_distinct(norm_name("competitor_hotel_name")).alias("exact"), F.count(F.lit(1)).alias("n")
    )
    for r in got.join(exact, ["checkin_date", "platform"]).collect():
        assert r.snapshot_count == r.n
        assert abs(r.approx_hotels - r.exact) <= 0.05 * r.exact


def test_quantiles_within_rank_bound(spark, sf_small):
    got = {(r.checkin_date, r.platform): r for r in jobs.approx_price_quantiles(spark, sf_small).collect()}
    s = spark.read.parquet(f"{sf_small}/price_snapshots.parquet").where(
        (F.col("scrape_status") == "success") & (F.col("discounted_price_vnd") > 0)
    )
    groups = s.groupBy("checkin_date", F.lower("source_platform").alias("platform")).agg(
        F.sort_array(F.collect_list("discounted_price_vnd")).alias("prices")
    )
    for r in groups.collect():
        g = got[(r.checkin_date, r.platform)]
        n = len(r.prices)
        assert g.price_count == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, g.p50_price), (0.9, g.p90_price)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(r.prices) if p == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
