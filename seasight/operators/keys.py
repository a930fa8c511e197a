"""Key checks: foreign-key orphans, their enforcement, and the key difference for appends.

Parent key sets are deduplicated before joining.  Dimension parents are a
few rows and Spark broadcasts them on its size estimate; a parent that grows
with the data (bookings for reviews) is joined by shuffle, never collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyCheck:
    """``column`` of the child must appear in ``parent_keys`` (a one-column DataFrame).

    ``narrow`` marks a parent that grows with the data: its keys are first
    narrowed to the child's values before they are deduplicated.
    """

    column: str
    parent_keys: DataFrame
    narrow: bool = False


def _marker(i: int) -> str:
    return f"_fk{i}"


def mark_orphans(df: DataFrame, checks: list[KeyCheck]) -> tuple[DataFrame, list[Column]]:
    """Left-join each parent key set once; returns the frame and one orphan predicate per check.

    A key is an orphan when it is not null and has no parent; null keys pass.
    Every key is checked on the same full input.
    """
    out = df
    preds = []
    for i, chk in enumerate(checks):
        keys = chk.parent_keys.select(F.col(chk.parent_keys.columns[0]).alias(f"_pk{i}"))
        if chk.narrow:
            values = df.select(F.col(chk.column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
            keys = keys.join(values, keys[f"_pk{i}"] == values["_v"], "left_semi")
        keys = keys.distinct().withColumn(_marker(i), F.lit(True))
        out = out.join(keys, out[chk.column] == keys[f"_pk{i}"], "left").drop(f"_pk{i}")
        preds.append(F.col(chk.column).isNotNull() & F.col(_marker(i)).isNull())
    return out, preds


def drop_markers(df: DataFrame, checks: list[KeyCheck]) -> DataFrame:
    return df.drop(*[_marker(i) for i in range(len(checks))])


def with_parents(checks: list[KeyCheck]) -> list[KeyCheck]:
    """The checks whose parent holds a key; an empty parent says nothing about its children."""
    return [chk for chk in checks if chk.parent_keys.where(F.col(chk.parent_keys.columns[0]).isNotNull()).head(1)]


def fk_orphans(df: DataFrame, checks: list[KeyCheck]) -> DataFrame:
    """Per checked column, each distinct non-null value missing from its parent and its row count.

    Each column is first reduced to (value, rows) by a partial aggregation,
    then anti-joined to its parent, so only distinct values cross the shuffle.
    An empty parent skips its column.
    """
    parts = [df.sparkSession.createDataFrame([], "column_name string, orphan_value bigint, row_count bigint")]
    for chk in with_parents(checks):
        counts = (
            df.where(F.col(chk.column).isNotNull())
            .groupBy(F.col(chk.column).alias("v"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        parent = chk.parent_keys.select(F.col(chk.parent_keys.columns[0]).alias("v")).distinct()
        orphans = counts.join(parent, "v", "left_anti")
        parts.append(
            orphans.select(
                F.lit(chk.column).alias("column_name"),
                F.col("v").cast("bigint").alias("orphan_value"),
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def fk_enforce(df: DataFrame, checks: list[KeyCheck]) -> DataFrame:
    """Keep rows whose every checked key is null or present in its parent; columns unchanged.  An empty parent skips its key."""
    checks = with_parents(checks)
    marked, orphan = mark_orphans(df, checks)
    if not orphan:
        return df
    return drop_markers(marked.where(~reduce(lambda a, b: a | b, orphan)), checks)


def stored_hits(incoming: DataFrame, stored: DataFrame, key: tuple[str, ...], prefix: str = "_s_") -> DataFrame:
    """The distinct stored keys that also occur in ``incoming`` (nulls matching nulls), columns ``prefix + key``.

    Stored keys are first narrowed to the batch's keys by a semi-join, so the
    deduplication that follows only sees keys of this batch; the cost of a
    load follows the batch, not the size of the stored table.
    """
    batch_keys = incoming.select(*[F.col(k).alias(f"_b_{k}") for k in key]).distinct()
    sk = stored.select(*[F.col(k).alias(f"{prefix}{k}") for k in key])
    cond = reduce(lambda a, b: a & b, [sk[f"{prefix}{k}"].eqNullSafe(batch_keys[f"_b_{k}"]) for k in key])
    return sk.join(batch_keys, cond, "left_semi").distinct()


def new_rows(incoming: DataFrame, stored: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Incoming rows whose key is not stored yet; nulls in a key match nulls.

    Without a key every incoming row is new.  Repeats within the batch all stay.
    """
    if not key:
        return incoming
    hits = stored_hits(incoming, stored, key)
    cond = reduce(lambda a, b: a & b, [incoming[k].eqNullSafe(hits[f"_s_{k}"]) for k in key])
    return incoming.join(hits, cond, "left_anti")


def smallest_per_group(df: DataFrame, group: str, order: str, n: int) -> DataFrame:
    """The ``n`` smallest rows by ``order`` in each ``group``, with their rank from 1."""
    w = Window.partitionBy(group).orderBy(order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
