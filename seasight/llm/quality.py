"""Quality of a text from 0 to 1: random-indexing word vectors, pooled per document, and a small neural network.

Every word starts with a fixed random vector of a few ones and minus ones.
Adding up the random vectors of the words around it, over the whole corpus,
gives each word a vector that says what company it keeps.  A document is the
mean of its words' vectors, and a two-layer network learned from labelled
documents turns that mean into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from seasight.llm.sizes import in_slices
from seasight.llm.toxicity import labelled_sample

WORD = re.compile(r"\w+|[^\w\s]+")
ROWS, SIZE, ONES, REACH = 8192, 32, 2, 2
REPEATED = 0  # stands for a word that is also one of the ``REACH`` words before it
CACHED, LONGEST_CACHED = 500_000, 64
WORDS_AT_ONCE = 200_000


class WordRows(dict):
    """Rows (packed 32-bit integers) of the words in each piece of text between white space; a row is a hash of its word."""

    def __missing__(self, piece: str) -> bytes:
        rows = np.array([crc32(w.encode("utf-8", "replace")) % (ROWS - 1) + 1 for w in WORD.findall(piece)], np.int32).tobytes()
        if len(piece) <= LONGEST_CACHED and len(self) < CACHED:
            self[piece] = rows
        return rows

    def of(self, text: str | None) -> np.ndarray:
        words = np.frombuffer(b"".join(map(self.__getitem__, (text or "").lower().split())), np.int32)
        again = np.zeros(len(words), bool)
        for gap in range(1, REACH + 1):
            again[gap:] |= words[gap:] == words[:-gap]
        return np.where(again, REPEATED, words)


def _add_neighbours(table: np.ndarray, ids: np.ndarray, places: np.ndarray, signs: np.ndarray) -> None:
    """Add to each word's vector the random vectors of the ``REACH`` words on either side; ``ids`` starts with padding."""
    for start in range(REACH, len(ids), WORDS_AT_ONCE):
        right = ids[start : start + WORDS_AT_ONCE]
        for gap in range(1, REACH + 1):
            left = ids[start - gap : start - gap + len(right)]
            for k in range(ONES):
                for word, neighbour in ((left, right), (right, left)):
                    table += np.bincount(word * SIZE + places[neighbour, k], signs[neighbour, k], len(table))


def word_vectors(docs: DataFrame, seed: int = 1) -> np.ndarray:
    """One vector of length one per row of words, from their neighbours in every text of ``docs``.

    Each task adds up its own table, whose size is fixed; Spark sums the
    tables, so the driver gets ``ROWS`` short rows whatever the corpus holds.
    What all words have in common is taken out; a row without words is zero.
    """
    names = [f"v{k}" for k in range(SIZE)]
    random = np.random.default_rng(seed)
    places = random.integers(0, SIZE, (ROWS + 1, ONES), np.int32)
    signs = random.choice([-1.0, 1.0], (ROWS + 1, ONES))
    signs[ROWS] = 0  # the padding between texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, table, padding = WordRows(), np.zeros((ROWS + 1) * SIZE), np.full(REACH, ROWS, np.int32)
        for batch in in_slices(batches, 200):
            texts = [part for text in batch.column("text") for part in (padding, rows.of(text.as_py()))]
            _add_neighbours(table, np.concatenate([*texts, padding]), places, signs)
        counts = table.reshape(-1, SIZE)[:ROWS].astype(np.int64)
        used = np.flatnonzero(counts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, np.ascontiguousarray(counts[used].T))], ["row", *names])

    parts = docs.select("text").mapInArrow(run, ", ".join(f"{n} long" for n in ["row", *names]))
    found = parts.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    vectors, row = np.zeros((ROWS, SIZE)), found["row"].to_numpy()
    if len(row):
        vectors[row] = np.stack([found[n].to_numpy() for n in names], axis=1)
        for _ in range(2):
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            vectors[row] -= vectors[row].mean(axis=0)
    return vectors.astype(np.float32)


def pooled(text: str | None, rows: WordRows, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of a text's words; zero without words."""
    ids, times = np.unique(rows.of(text), return_counts=True)
    return times @ vectors[ids] / max(1, times.sum())


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, scaling of the pooled vectors, two layers, and what turns their output into a calibrated probability."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0
    shift: float = 0.0

    def logits(self, pools: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        return np.tanh((pools - self.centre) / self.spread @ inner + inner_bias) @ outer + outer_bias

    def probability(self, pools: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pools) / self.temperature + self.shift, -500, 500)))


def _train(x: np.ndarray, y: np.ndarray, hidden: int, steps: int, penalty: float, rate: float = 0.01) -> tuple[np.ndarray, ...]:
    """Weights of the two layers, by Adam on all rows at once; both grades weigh the same."""
    random = np.random.default_rng(0)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    for step in range(1, steps + 1):
        inner, inner_bias, outer, outer_bias = layers
        active = np.tanh(x @ inner + inner_bias)
        error = (1 / (1 + np.exp(-(active @ outer + outer_bias))) - y) * weight
        back = np.outer(error, outer) * (1 - active**2)
        slopes = [x.T @ back + penalty * inner, back.sum(axis=0), active.T @ error + penalty * outer, error.sum(keepdims=True)]
        for k, slope in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope**2
            layers[k] = layers[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def fit(sample: DataFrame, vectors: np.ndarray, share: float | None = None, hidden: int = 16, steps: int = 400, penalty: float = 1e-5) -> QualityModel:
    """Learn from a bounded sample (``grade`` 0 or 1, ``text``).

    A fifth of the sample is kept from training; the temperature is the one
    that makes the probabilities of that fifth most likely.  ``share`` is the
    part of grade 1 among all labelled documents, for a sample with another
    balance.  With fewer than two grades there is nothing to learn: every text
    gets that grade, or 0.5 without a sample.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = WordRows()
        for batch in in_slices(batches):
            pools = [pooled(t.as_py(), rows, vectors).tolist() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(pools, pa.list_(pa.float64()))], ["grade", "pool"])

    found = sample.mapInArrow(run, "grade int, pool array<double>").orderBy("grade", "pool").toArrow()
    y = found["grade"].to_numpy().astype(float)
    if len(np.unique(y)) < 2:
        certain = 0.0 if not len(y) else 500.0 if y[0] == 1 else -500.0
        nothing = (np.zeros((SIZE, 1)), np.zeros(1), np.zeros(1), np.zeros(1))
        return QualityModel(vectors, np.zeros(SIZE), np.ones(SIZE), nothing, 1.0, certain)
    x = found["pool"].combine_chunks().flatten().to_numpy().reshape(len(y), SIZE)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    apart = np.random.default_rng(0).permutation(len(y)) % 5 == 0
    model = QualityModel(vectors, centre, spread, _train(((x - centre) / spread)[~apart], y[~apart], hidden, steps, penalty))
    raw, truth = model.logits(x[apart]), 2 * y[apart] - 1
    choices = np.geomspace(0.1, 10, 81)
    temperature = float(choices[np.argmin([np.logaddexp(0, -truth * raw / t).sum() for t in choices])])
    odds = np.log(share / (1 - share)) if share and share < 1 else 0.0
    return QualityModel(vectors, centre, spread, model.layers, temperature, float(odds))


def score_quality(docs: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """``docs`` with the chance that each whole text is a good one as a last column ``column`` (replaced if present).

    A null text counts as empty, and an empty text gets what the network says of a document without words.
    """
    kept = [f for f in docs.schema.fields if f.name.lower() != column.lower()]
    schema = StructType([*kept, StructField(column, DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, known = WordRows(), shared.value
        for batch in in_slices(batches):
            pools = np.array([pooled(t.as_py(), rows, known.vectors) for t in batch.column("text")]).reshape(-1, SIZE)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(known.probability(pools))], schema.names)

    return docs.mapInArrow(run, schema)


def learn_quality(corpus: DataFrame, labelled: DataFrame, labels: DataFrame, grade_col: str = "quality", per_grade: int = 2000) -> QualityModel:
    """Word vectors from all texts of ``corpus``, and a network from up to ``per_grade`` documents of each grade in ``labels``.

    ``labelled`` holds the texts that may be learned from.  Null grades don't count; of several labels of a document the highest does.
    """
    graded = labels.where(F.col(grade_col).isin(0, 1))
    share = graded.agg(F.avg(grade_col)).first()[0]
    return fit(labelled_sample(labelled, graded, grade_col, per_grade), word_vectors(corpus), share)
