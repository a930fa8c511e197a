from pyspark.sql import Window
from pyspark.sql import functions as F

from seasight.functions.ids import consecutive_ids


def test_consecutive_ids_match_row_number(spark):
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") % 97).alias("k"), F.col("id").alias("u")
    )
    got = consecutive_ids(df, [F.col("k"), F.col("u").desc()], "n", 42)
    want = df.withColumn("n", (F.row_number().over(Window.orderBy(F.col("k"), F.col("u").desc())) + 41).cast("bigint"))
    assert got.count() == 5000
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_consecutive_ids_on_empty(spark):
    df = spark.range(0).select(F.col("id").alias("k"))
    assert consecutive_ids(df, [F.col("k")]).count() == 0


def test_with_previous_matches_lag_on_a_hot_group(spark):
    from seasight.functions.ids import with_previous

    # One group holds most rows; a few small groups and a null key around it.
    hot = spark.range(0, 3000, numPartitions=9).select(F.lit("hot").alias("g"), F.col("id").alias("t"), (F.col("id") * 7 % 11).alias("v"))
    small = spark.range(0, 40).select(F.when(F.col("id") % 3 == 0, None).otherwise((F.col("id") % 4).cast("string")).alias("g"), F.col("id").alias("t"), F.col("id").alias("v"))
    df = hot.unionByName(small)
    got = with_previous(df, ["g"], [F.col("t")], ["v"])
    w = Window.partitionBy("g").orderBy("t")
    want = df.withColumn("previous_v", F.lag("v").over(w))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
