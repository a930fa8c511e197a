"""Runs of units (words or lines) that also start earlier in a corpus, found without comparing documents.

Winnowing picks, in every window of ``window`` units, the place whose short
run of ``gram`` units has the smallest hash.  Equal windows pick equal places,
so a window can only repeat where the hash of its place repeats.  Unrepeated
hashes, most of a corpus, are dropped by a count; only the windows around the
others are looked up by the hash of all their units.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasight.llm.sizes import broadcast_if_small, free_shuffles, in_slices

STEP = 0x9E3779B97F4A7C15
MIX = 0xD6E8FEB86659FD93
NO_ID = -(2**63)  # keys of rows without an id begin here and end well below any id
SPARK_SEED = 42  # of the xxhash64 function


@dataclass(frozen=True)
class Units:
    """How a text is cut into units (bytes), how many make a window, and how many of those are hashed to pick places.

    ``few`` says that a corpus has so few units that storing the picked places
    costs less than picking them twice.
    """

    cut: Callable[[str | None], list[bytes]]
    window: int
    gram: int
    few: bool = False


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2 and so on; kept for the longest text so far, as all texts begin with the same ones."""
    if len(_POWERS.get(base, ())) < count:
        factors = np.full(2 * count, base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.multiply.accumulate(factors)
    return _POWERS[base][:count]


def smallest_places(values: np.ndarray, size: int) -> np.ndarray:
    """Where the first smallest value of every window of ``size`` values is; windows double in length until they have it."""
    places, lowest, reach = np.arange(len(values)), values, 1
    while reach < size:
        step = min(reach, size - reach)
        further = lowest[step:] < lowest[:-step]
        places = np.where(further, places[step:], places[:-step])
        lowest, reach = np.minimum(lowest[:-step], lowest[step:]), reach + step
    return places


def run_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` unit hashes."""
    if len(units) < size:
        return np.zeros(0, np.uint64)
    # Running sums of unit * STEP ** place; dividing a run's sum by STEP ** start makes equal runs equal anywhere.
    powers = _powers(STEP, len(units))
    sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(units * powers)])
    found = (sums[size:] - sums[:-size]) * _powers(pow(STEP, -1, 2**64), len(units) - size + 1)
    found ^= found >> np.uint64(32)
    found *= np.uint64(MIX)
    return found ^ (found >> np.uint64(29))


def windows(text: str | None, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of a text: its hash, the place picked in it, and that place's hash."""
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, units.cut(text))), ">u8").astype(np.uint64)
    whole = run_hashes(hashes, units.window)
    if not len(whole):
        return whole, np.zeros(0, np.int64), whole
    grams = run_hashes(hashes, units.gram)
    picked = smallest_places(grams, units.window - units.gram + 1)
    return whole, picked, grams[picked]


def _batch(docs: list[int], parts: list[tuple], names: list[str], lists: bool = False) -> pa.RecordBatch:
    """One row per element of each document's arrays in ``parts``; with ``lists``, the last two arrays hold list values and sizes."""
    columns = [np.concatenate(c) if parts else np.zeros(0, np.int64) for c in (zip(*parts) if parts else [[]] * (len(names) - 1 + lists))]
    columns = [c.view(np.int64) for c in columns]
    rows = [np.repeat(np.array(docs, np.int64), [len(p[0]) for p in parts]), *columns]
    if lists:
        *rows, values, sizes = rows
        rows.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values)))
    return pa.RecordBatch.from_arrays([r if isinstance(r, pa.Array) else pa.array(r) for r in rows], names)


def _places(docs: DataFrame, units: Units) -> DataFrame:
    """``doc``, ``place``, ``times``: the hashes picked in every document, equal ones counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            parts = []
            for text in batch.column("text"):
                _, picked, hashes = windows(text.as_py(), units)
                parts.append(np.unique(hashes[np.flatnonzero(np.diff(picked, prepend=-1))], return_counts=True))
            yield _batch(batch.column("doc").to_pylist(), parts, ["doc", "place", "times"])

    return docs.mapInArrow(run, "doc long, place long, times long")


def _stretches(docs: DataFrame, units: Units) -> DataFrame:
    """Consecutive windows around each picked place whose hash is among the document's ``places``.

    ``doc``, ``start`` (of the first window), ``stretch`` (a hash of all its units) and ``windows`` (each one's hash).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            parts = []
            for text, wanted in zip(batch.column("text"), batch.column("places")):
                whole, picked, hashes = windows(text.as_py(), units)
                at = np.flatnonzero(np.isin(hashes, wanted.values.to_numpy().view(np.uint64)))
                first = np.flatnonzero(np.diff(picked[at], prepend=-1))
                sizes = np.diff(first, append=len(at))
                within = np.arange(len(at)) - np.repeat(first, sizes)
                stretch = np.add.reduceat(whole[at] * _powers(MIX, units.window)[within], first) if len(at) else whole[at]
                parts.append((at[first], stretch ^ sizes.astype(np.uint64), whole[at], sizes))
            # The last two arrays are longer than the others; they become one list column.
            yield _batch(batch.column("doc").to_pylist(), parts, ["doc", "start", "stretch", "windows"], lists=True)

    return docs.mapInArrow(run, "doc long, start long, stretch long, windows array<long>")


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(broadcast_if_small(ids), "doc", how)


def repeated_windows(docs: DataFrame, units: Units) -> DataFrame:
    """``doc``, ``repeats`` for documents (``doc``, ``text``) with windows that also start earlier.

    Earlier means in a document with a smaller ``doc``, or before in the same
    one.  ``repeats`` lists (start, count, check): ``count`` windows from unit
    ``start`` on, if ``check`` is their common hash; a count of -1 means the
    whole text, if ``check`` is its hash.  Exact copies are settled by a digest of the text and leave
    the rest of the work.  Every group is reduced by a partial minimum or
    count before it is shuffled, and joined back, so none lies in one task.
    """
    texts = docs.where("text is not null").select("doc", F.xxhash64("text").alias("a"), F.md5("text").alias("b"))
    first_copy = texts.groupBy("a", "b").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("last > first")
    copies = broadcast_if_small(texts.join(first_copy, ["a", "b"]).where("doc > first").select("doc", "a").distinct())
    originals = docs.withColumn("a", F.xxhash64("text")).join(copies, ["doc", "a"], "left_anti").select("doc", "text")

    places = _places(originals, units)
    if units.few:
        places = places.checkpoint()
    again = places.groupBy("place").agg(F.sum("times").alias("n")).where("n > 1").select("place")
    noted = places.join(again, "place").groupBy("doc").agg(F.collect_list("place").alias("places")).checkpoint()
    free_shuffles(docs.sparkSession)
    stretches = _stretches(_only(originals, noted.select("doc"), "left_semi").join(noted, "doc"), units)

    # Equal stretches: all windows of the later ones repeat.  The first ones are judged window by window.
    where = F.struct("doc", "start")
    firsts = stretches.groupBy("stretch").agg(F.min(where).alias("first"), F.min_by("windows", where).alias("windows"))
    later = (
        stretches.select("stretch", where.alias("at"), F.size("windows").alias("count"))
        .join(firsts.select("stretch", "first"), "stretch")
        .where(F.col("at") > F.col("first"))
        .select("at.doc", "at.start", "count", F.col("stretch").alias("check"))
    )
    single = firsts.select("first", F.posexplode("windows").alias("k", "window")).select(
        "window", F.struct(F.col("first.doc").alias("doc"), (F.col("first.start") + F.col("k")).alias("start")).alias("at")
    )
    known = single.groupBy("window").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    others = single.join(known, "window").where(F.col("at") > F.col("first")).select("at.doc", "at.start", F.lit(1).alias("count"), F.col("window").bitwiseXOR(1).alias("check"))
    whole = copies.select("doc", F.lit(0).cast("long").alias("start"), F.lit(-1).alias("count"), F.col("a").alias("check"))
    found = later.unionByName(others).unionByName(whole)
    return found.groupBy("doc").agg(F.collect_list(F.struct("start", "count", "check")).alias("repeats"))


def covered(text: str | None, units: Units, repeats: list[dict] | None) -> np.ndarray:
    """Which units of a text lie in one of its repeated windows."""
    size = len(units.cut(text))
    edges = np.zeros(size + 1, np.int64)
    if repeats and size >= units.window:
        start, count, check = (np.array([r[k] for r in repeats], np.int64) for k in ("start", "count", "check"))
        # Texts that share an id have their repeats in one list; the hash tells whose they are.
        if (count < 0).any() and xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), SPARK_SEED) in check[count < 0].view(np.uint64):
            return np.ones(size, bool)
        whole = windows(text, units)[0]
        fits = np.flatnonzero((count > 0) & (start + count <= len(whole)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(whole * _powers(MIX, len(whole)))])
        first, size_of = start[fits], count[fits]
        # As in ``_stretches``: the hash of several windows in a row, from running sums.
        hashes = (sums[first + size_of] - sums[first]) * _powers(pow(MIX, -1, 2**64), len(whole) + 1)[first] ^ size_of.astype(np.uint64)
        own = fits[hashes.view(np.int64) == check[fits]]
        np.add.at(edges, start[own], 1)
        np.add.at(edges, start[own] + count[own] + units.window - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def with_repeats(docs: DataFrame, units: Units) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, with the ``repeats`` of its id, null where a document has none.

    A row without an id is a document of its own, before all that have one.  Where few enough documents have repeats
    for a broadcast of their ids, only those texts are shuffled.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2) + NO_ID).alias("doc")
    repeats = repeated_windows(docs.select(doc, "text"), units).checkpoint()
    free_shuffles(docs.sparkSession)
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), doc)
    ids = broadcast_if_small(repeats.select("doc"))
    found = keyed.join(ids, "doc", "left_semi").join(repeats, "doc").select("row", "repeats")
    none = keyed.join(ids, "doc", "left_anti").select("row", F.lit(None).cast(repeats.schema["repeats"].dataType).alias("repeats"))
    return found.unionByName(none)
