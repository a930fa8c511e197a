"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

Fingerprints are cut into blocks.  Two that differ in at most ``max_bits`` bits
agree on all blocks but ``max_bits``, so they meet under one of the keys made of
the other blocks; only fingerprints that meet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from seasight.operators.components import connected_components
from seasight.session import shared_dir

SEED, BITS = 42, 64
# Row 256 * k + v has the bits of value v for byte k of a hash.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased; words are what ASCII white space separates.  A text
    of fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[: len(words) - shingle]] if len(words) > shingle else [0]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :])], np.uint64)
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.einsum("kv,vb->kb", np.bincount(places.ravel(), minlength=2048).reshape(8, 256), BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """The columns of ``docs`` but ``text``, and the ``fingerprint`` of every document."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(found, pa.int64())], [*others, "fingerprint"])

    return docs.mapInArrow(run, StructType([*(docs.schema[c] for c in others), StructField("fingerprint", LongType())]))


def _hex(fingerprint: str) -> F.Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def block_keys(fingerprint: F.Column, max_bits: int, blocks: int) -> F.Column:
    """One key for every choice of ``blocks - max_bits`` blocks: the fingerprint's bits in those blocks."""
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - max_bits)):
        mask = sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen)
        mask -= (mask >> (BITS - 1)) << BITS
        keys.append(F.xxhash64(F.lit(number), fingerprint.bitwiseAND(F.lit(mask).cast("bigint"))))
    return F.array(*keys)


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of signed numbers it would count the absolute value's bits


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` bits that connect all fingerprints that such links can connect, one less than each set's size."""
    rest, links = np.unique(members), []
    while len(rest) > 1:
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            # A bounded slice at a time; what is reached leaves the rest at once.
            now, reached = reached[:64], reached[64:]
            near = differing_bits(now[:, None], rest[None, :]) <= max_bits
            hit = near.any(axis=0)
            links += zip(now[near[:, hit].argmax(axis=0)].tolist(), rest[hit].tolist())
            reached, rest = np.concatenate([reached, rest[hit]]), rest[~hit]
    return links


def near_links(distinct: DataFrame, max_bits: int = 4, blocks: int = 7, tile: int = 4096) -> DataFrame:
    """``a``, ``b``: enough links between fingerprints at most ``max_bits`` bits apart to connect all that belong together.

    Keys that more than ``tile`` fingerprints share are split into tiles, one
    for every two parts of the key's fingerprints, so that no task gets an
    unbounded group and yet all of a group are compared.
    """
    keyed = distinct.select(F.explode(block_keys(F.col("fingerprint"), max_bits, blocks)).alias("key"), "fingerprint")
    shared = keyed.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / tile).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    # Spark takes the exploded keys to be as small as the fingerprints and would broadcast them all.
    tiles = (
        keyed.hint("merge").join(shared, "key")
        .withColumn("part", part)
        .select("key", "part", "fingerprint", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .groupBy("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("members")
            values, sizes = groups.flatten().to_numpy(), groups.value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            # Most groups are pairs; those are compared all at once.
            pairs = starts[sizes == 2]
            a, b = values[pairs], values[pairs + 1]
            near = differing_bits(a, b) <= max_bits
            links = [(a[near], b[near])]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                if found := spanning_links(values[start : start + size], max_bits):
                    links.append(tuple(np.array(found, np.int64).T))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*links)], ["a", "b"])

    return tiles.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, blocks: int = 7) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, ``group_fingerprint`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links reach, the
    document itself included.  ``group_fingerprint`` is one value per
    component.  Null and empty texts have fingerprint zero and are linked like
    any other; a null ``doc_id`` never names a component unless all its members
    have none.  Repeated rows stay repeated.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs.select("doc_id", "text"), shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(near_links(distinct.select("fingerprint"), max_bits, blocks))
    grouped = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "group_fingerprint", F.coalesce("component", "fingerprint")
    )
    named = grouped.groupBy("group_fingerprint").agg(F.min("first_id").alias("component_id"))
    of = grouped.select("fingerprint", "group_fingerprint").join(named, "group_fingerprint")
    return marked.join(of, "fingerprint").select("doc_id", _hex("fingerprint").alias("fingerprint"), "component_id", "group_fingerprint")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` left when every group of near duplicates keeps one, which has its smallest ``doc_id``.

    An id tells rows apart only where it is not repeated; rows that share one,
    or have none, are told apart by their fingerprints.
    """
    found = near_duplicates(docs, shingle, max_bits)
    names_group = F.col("doc_id").eqNullSafe(F.col("component_id"))
    kept = (
        found.groupBy(F.col("doc_id").alias("_kept"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.max(names_group).alias("_names_group"))
        .where("_names_group")
        .checkpoint()
    )
    columns = [docs[c] for c in docs.columns]
    rows = docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]))
    single = rows.where("_rows = 1").select(*columns)
    if not kept.where("_rows > 1").head(1):
        return single
    chosen = found.where(names_group).groupBy("group_fingerprint").agg(F.min("fingerprint").alias("_print"), F.first("component_id").alias("_id"))
    shared = fingerprints(rows.where("_rows > 1").select(docs["doc_id"], docs["text"], F.struct(*columns).alias("row")), shingle)
    one_each = shared.withColumn("fingerprint", _hex("fingerprint")).dropDuplicates(["doc_id", "fingerprint"])
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("fingerprint") == F.col("_print"))
    return single.unionByName(one_each.join(chosen, same, "left_semi").select("row.*"))
