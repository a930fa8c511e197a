"""Warehouse tables stored as Parquet: partitioned snapshot storage and mart publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasight.functions import utc_date
from seasight.operators.conform import conform_snapshots


def store_snapshots_partitioned(snapshots: DataFrame, path: str) -> DataFrame:
    """Store conformed snapshots under ``path`` partitioned by observation date, then read them back.

    ``snapshot_date`` is the UTC day of ``snapshot_datetime``, so a row that
    lands late still goes to the day it was observed.  Writing replaces the
    stored contents, so a rerun on the same input gives the same table.  The
    rebalance hint lets adaptive execution split a heavy day across writers
    instead of sending it to one task.
    """
    rows = conform_snapshots(snapshots, with_failures=False).withColumn("snapshot_date", utc_date("snapshot_datetime"))
    (
        rows.hint("rebalance", "snapshot_date")
        .write.mode("overwrite")
        .partitionBy("snapshot_date")
        .parquet(path)
    )
    return read_snapshots(snapshots.sparkSession, path)


def read_snapshots(spark, path: str, first=None, last=None) -> DataFrame:
    """Read stored snapshots, pruning partitions to ``[first, last]`` observation dates when given."""
    df = spark.read.parquet(path)
    if first is not None:
        df = df.where(F.col("snapshot_date") >= F.lit(str(first)).cast("date"))
    if last is not None:
        df = df.where(F.col("snapshot_date") <= F.lit(str(last)).cast("date"))
    return df
