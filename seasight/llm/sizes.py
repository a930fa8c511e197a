"""Bounds on what a broadcast or a Python worker holds."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasight.session import shared_dir

MOST_ROWS = 1_000_000
ROWS_AT_ONCE = 1000


def broadcast_if_small(df: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """``df`` stored in the shared folder, marked for broadcast if it has ``most_rows`` rows or fewer.

    Meant for narrow rows (ids, hashes, numbers), so that the row bound is a
    size bound.  Larger tables come back unmarked and are joined by a shuffle.
    """
    shared_dir(df.sparkSession)
    stored = df.checkpoint()
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds Python copies and results of few texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps whose results are stored.

    It does so once the driver's garbage is collected, which a driver with
    little to do may put off until the executors' disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
