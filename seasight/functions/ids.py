"""Consecutive numbering of a sorted DataFrame without funnelling it through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasight.session import shared_dir


def consecutive_ids(df: DataFrame, order: list, name: str = "row_id", start: int = 1) -> DataFrame:
    """Add ``name`` = ``start``, ``start`` + 1, ... following ``order`` (which must be a total order).

    The rows are range-partitioned by a distributed sort and checkpointed in
    the shared folder, so both passes below see the same partitions.  Each
    partition's row count is then turned into an offset; only that small
    table (one row per partition) is broadcast back, and every partition
    numbers its own rows.
    """
    shared_dir(df.sparkSession)
    placed = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition index in the upper bits.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.lit(start) + F.coalesce("_before", F.lit(0)) + local).cast("bigint"))
        .drop("_part", "_mono", "_before")
    )


def with_previous(df: DataFrame, keys: list[str], order: list, carry: list[str], prefix: str = "previous_") -> DataFrame:
    """Attach, to each row, columns ``carry`` of the row before it within its ``keys`` group.

    This is ``lag`` over ``Window.partitionBy(keys).orderBy(order)`` without
    placing a group in one task: rows are numbered in global (keys, order)
    order by a distributed sort, which splits even a very large group across
    partitions by ``order``, and each row is joined to row number - 1 on that
    unique number.  The previous row counts only when it has the same keys.
    ``order`` must make the order total.
    """
    numbered = consecutive_ids(df, [F.col(k) for k in keys] + list(order), "_seq")
    before = numbered.select(
        (F.col("_seq") + 1).alias("_seq"),
        *[F.col(k).alias(f"_pk_{k}") for k in keys],
        *[F.col(c).alias(f"{prefix}{c}") for c in carry],
    )
    joined = numbered.join(before, "_seq", "left")
    same = None
    for k in keys:
        cond = F.col(k).eqNullSafe(F.col(f"_pk_{k}"))
        same = cond if same is None else (same & cond)
    return joined.select(
        *df.columns,
        *[F.when(same, F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in carry],
    )
