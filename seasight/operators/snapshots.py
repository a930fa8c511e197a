"""Snapshot-table operators: opt-in batch deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Columns deciding which copy is kept, each descending with nulls last.
DEDUP_ORDER = ("snapshot_datetime", "hotel_link", "competitor_hotel_name")


def batch_dedup(batch: DataFrame, key: str = "snapshot_id", order=DEDUP_ORDER) -> DataFrame:
    """Keep one row per ``key``, the first under an explicit order.

    Loading never deduplicates on its own (a batch may legitimately repeat a
    key); this is the opt-in step.  Spark limits each partition to its top row
    per key before the shuffle, so repeated keys are collapsed map-side.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return batch.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
