"""Draws documents that read like a target collection, by importance resampling over hashed word runs.

Runs of one to three words fall into a fixed number of buckets by their
checksum.  A bucket that is more common in the target than in the corpus speaks
for a document, a less common one against it; a random term per document then
turns taking the highest scores into a weighted draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from seasight.functions.ids import consecutive_ids
from seasight.llm.sizes import in_slices
from seasight.session import shared_dir

# Words are digits, lower-case ASCII letters and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CACHED, LONGEST_CACHED = 500_000, 64
LONGEST_RUN = 3


class Words(dict):
    """The words of each piece of text between ASCII white space, as UTF-8 joined by single spaces."""

    def __init__(self):
        self.split = pre_tokenizers.Split(Regex(BETWEEN_WORDS), "removed")

    def __missing__(self, piece: bytes) -> bytes:
        text = piece.decode()
        words = " ".join([text[start:end] for _, (start, end) in self.split.pre_tokenize_str(text)]).encode()
        if len(piece) <= LONGEST_CACHED and len(self) < CACHED:
            self[piece] = words
        return words

    def runs(self, text: str | None, buckets: int) -> tuple[int, np.ndarray]:
        """How many words a text has, and the bucket of every run of one to three consecutive ones."""
        # Lower-casing bytes changes A to Z alone.
        pieces = (text or "").encode("utf-8", "replace").lower().split()
        joined = b" ".join(filter(None, map(self.__getitem__, pieces)))
        if not joined:
            return 0, np.zeros(0, np.uint32)
        words, spaced = joined.split(b" "), joined.replace(b" ", b"\n ").split(b"\n")
        # The checksum of a run goes on from that of the run without its last word.
        sums = runs = list(map(crc32, words))
        for size in range(1, LONGEST_RUN):
            runs = list(map(crc32, spaced[size:], runs))
            sums = sums + runs
        return len(words), np.array(sums, np.uint32) % buckets


def bucket_runs(docs: DataFrame, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``features``: the packed bucket numbers of every text's word runs."""
    kind, packed = docs.schema["doc_id"].dataType.simpleString(), np.uint16 if buckets <= 1 << 16 else np.uint32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in in_slices(batches, 200):
            found = [words.runs(t.as_py(), buckets) for t in batch.column("text")]
            columns = [pa.array([n for n, _ in found], pa.int64()), pa.array([len(f) for _, f in found], pa.int64())]
            columns.append(pa.array([f.astype(packed).tobytes() for _, f in found], pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, features binary")


def _numbers(packed: pa.Scalar, buckets: int) -> np.ndarray:
    return np.frombuffer(packed.as_py(), np.uint16 if buckets <= 1 << 16 else np.uint32)


def bucket_counts(runs: DataFrame, buckets: int) -> list[int]:
    """How many word runs of all rows fall into each bucket.  Tasks count their own rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in in_slices(batches):
            for packed in batch.column("features"):
                total += np.bincount(_numbers(packed, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = [0] * buckets
    for bucket, n in runs.select("features").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``.

    ``weight`` sums the gains of a document's word runs: a bucket's gain is
    1000 times the logarithm of its share of ``target`` over its share of
    ``docs``, both with one run added per bucket, rounded down.  ``score`` adds
    the random term, which depends on ``seed`` and ``doc_id`` alone.  Of the
    documents with ``min_words`` words or more, the ``percent`` % with the
    highest scores are drawn and ranked from 1 on, equal scores by the smaller
    ``doc_id``; ``rank`` is null for all others.  Null and empty texts have no
    words and weight 0.  A null ``doc_id`` is hashed as an empty one and comes
    first among equal scores.
    """
    shared_dir(docs.sparkSession)
    runs = bucket_runs(docs, buckets).checkpoint()
    have, want = bucket_counts(runs, buckets), bucket_counts(bucket_runs(target.select(F.lit(0).alias("doc_id"), "text"), buckets), buckets)
    here, there = sum(have) + buckets, sum(want) + buckets
    gains = np.array([math.floor(1000 * math.log((t + 1) * here / ((s + 1) * there))) for s, t in zip(have, want)], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            weights = [int(gains[_numbers(f, buckets)].sum()) for f in batch.column("features")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weights, pa.int64())], [*batch.schema.names[:3], "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = runs.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    enough = F.col("n_words") >= min_words
    drawn = percent * runs.where(enough).count() // 100
    order = [F.when(enough, 0).otherwise(1), F.col("score").desc(), F.col("doc_id"), F.col("n_features"), F.col("n_words")]
    place = F.col("place")
    return consecutive_ids(scored, order, "place").select("doc_id", "n_words", "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank"))
