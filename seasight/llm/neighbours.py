"""Approximate nearest neighbours by cosine over balanced posting lists.

Vectors near a border stand in several lists.  A neighbour graph over the
lists' centres, held in memory, finds the centres near a vector; a query reads
the lists whose centres are not much farther than the nearest one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasight.session import shared_dir


def _halves(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Which points belong to the second of two equal halves, cut across the line between two centres."""
    a, b = points[rng.choice(len(points), 2, replace=False)]
    for _ in range(6):
        lean = points @ (b - a)
        second = lean > np.median(lean)
        if not second.any():
            second = np.arange(len(points)) >= len(points) // 2
        a, b = points[~second].mean(0), points[second].mean(0)
    return second


def balanced_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Centres of ``count`` groups of nearly equal size: the largest group is halved again and again."""
    rng = np.random.default_rng(0)
    groups = [(-len(points), 0, np.arange(len(points)))]
    while len(groups) < count and -groups[0][0] > 1:
        _, _, members = heapq.heappop(groups)
        second = _halves(points[members], rng)
        for part in (members[~second], members[second]):
            heapq.heappush(groups, (-len(part), int(part[0]), part))
    return np.stack([points[m].mean(0) for _, _, m in groups])


@dataclass
class CentreGraph:
    """Centres, each linked to its nearest ones and to a few far ones."""

    centres: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centres: np.ndarray, degree: int = 12) -> CentreGraph:
        near = []
        for start in range(0, len(centres), 1024):
            part = centres[start : start + 1024]
            near.append(np.argsort((centres**2).sum(1) - 2 * part @ centres.T, axis=1, kind="stable")[:, 1 : degree + 1])
        far = np.random.default_rng(0).integers(0, len(centres), (len(centres), 4))
        return cls(centres, np.concatenate([np.concatenate(near), far], axis=1))

    def nearest(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and squared distances of about the ``count`` nearest centres of each point, nearest first."""
        count = min(count, len(self.centres))
        entry = np.linspace(0, len(self.centres) - 1, max(count, min(64, len(self.centres)))).astype(int)
        norms = (self.centres**2).sum(1)
        found = np.tile(entry, (len(points), 1))
        distance = norms[entry] - 2 * points @ self.centres[entry].T
        while True:
            order = np.argsort(distance, axis=1, kind="stable")[:, :count]
            best, best_distance = np.take_along_axis(found, order, 1), np.take_along_axis(distance, order, 1)
            near = np.sort(self.links[best].reshape(len(points), -1), axis=1)
            d = norms[near] - 2 * np.matmul(self.centres[near], points[:, :, None])[:, :, 0]
            d[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
            d[(near[:, :, None] == best[:, None, :]).any(2)] = np.inf
            if not (d.min(1) < best_distance[:, -1]).any():
                return best, np.maximum(best_distance + (points**2).sum(1)[:, None], 0)
            found, distance = np.concatenate([best, near], axis=1), np.concatenate([best_distance, d], axis=1)


def _unit(column: pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: F.Column,
    k: int = 5,
    list_size: int = 256,
    sample_rows: int = 20_000,
    copies: int = 4,
    border: float = 1.15,
    probes: int = 48,
    reach: float = 1.6,
    block: int = 4096,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: for each query row the ``k`` most similar other rows found.

    The score is the cosine of the original vectors in double precision; ties
    go to the smaller ``vec_id``.  Rows that are null, zero or hold null or
    non-finite numbers take no part, nor do rows without an id or of another
    length than most.  Centres are fitted on at most ``sample_rows`` vectors;
    every row is then indexed in the lists of up to ``copies`` centres at most
    ``border`` times as far as its nearest.  Of equal vectors only the ``k`` + 1
    smallest ids can ever be an answer, so only those are listed.  A query reads
    up to ``probes`` lists at most ``reach`` times as far as the nearest, and
    more where these hold too few vectors.  Long lists are read in blocks.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0)
    valid = vectors.where("vec_id is not null and embedding is not null").where(fine).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("query")
    )
    sizes = valid.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return valid.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    valid = valid.where(F.size("embedding") == sizes["size"])
    listed = valid.withColumn("copy", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("copy") <= k + 1)

    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toPandas()
    points = np.unique(np.stack(sample["embedding"].to_numpy()), axis=0)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    lists = max(1, min(sizes["count"] // list_size, len(points) // 8))
    graph = spark.sparkContext.broadcast(CentreGraph.build(balanced_centres(points, lists)))

    def placed(most: int, ratio: float, held: np.ndarray | None = None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, len(whole), 512):
                    batch = whole.slice(start, 512)
                    ids, distance = graph.value.nearest(_unit(batch.column("embedding")), most)
                    take = distance <= distance[:, :1] * ratio**2 + 1e-12
                    if held is not None:
                        before = np.cumsum(held[ids], axis=1) - held[ids]
                        take |= before < copies * (k + 1)
                    row, column = np.nonzero(take)
                    chosen = batch.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([pa.array(ids[row, column]), *(chosen.column(c) for c in ("vec_id", "embedding"))], ["list", "vec_id", "embedding"])

        return run

    schema = "list long, vec_id long, embedding array<double>"
    rows = listed.select(F.col("vec_id").cast("long"), "embedding")
    postings = rows.mapInArrow(placed(copies, border), schema).checkpoint()
    counts = postings.groupBy("list").count()
    held = np.zeros(lists, np.int64)
    for row in counts.collect():  # one row per list
        held[row["list"]] = row["count"]
    queries = valid.where("query").select(F.col("vec_id").cast("long"), "embedding").mapInArrow(placed(probes, reach, held), schema)

    blocks = counts.select("list", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    in_blocks = postings.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).drop("blocks")
    to_blocks = queries.join(blocks, "list").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")

    def best(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            ids, vectors = held["vec_id"].to_numpy(), np.stack(held["embedding"].to_numpy())
            norms = np.sqrt((vectors * vectors).sum(1))
            for start in range(0, len(asked), 1024):
                part = asked.iloc[start : start + 1024]
                q = np.stack(part["embedding"].to_numpy())
                q_norms = np.sqrt((q * q).sum(1))
                rough = (q @ vectors.T) / norms / q_norms[:, None]
                rough[part["vec_id"].to_numpy()[:, None] == ids] = -np.inf
                least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                # All that rounding could lift among the best are scored again, each in the same way.
                i, j = np.nonzero((rough >= least[:, None] - 1e-9) & (rough > -np.inf))
                score = (q[i] * vectors[j]).sum(1) / (q_norms[i] * norms[j])
                out.append(pd.DataFrame({"query_id": part["vec_id"].to_numpy()[i], "vec_id": ids[j], "score": score}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["list", "block"]
    found = to_blocks.groupBy(*keys).cogroup(in_blocks.groupBy(*keys)).applyInPandas(best, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
