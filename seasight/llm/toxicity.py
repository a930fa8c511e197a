"""Toxicity grades from a cumulative-link ordinal regression over the words of a document."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasight.llm.sizes import broadcast_if_small, in_slices

WORD = re.compile(r"\w+")
PARTS = 8


@dataclass(frozen=True)
class OrdinalModel:
    """One weight per word, shared by all thresholds; ``thresholds[k]`` separates grades up to k from those above."""

    grades: list[int]
    thresholds: list[float]
    weights: dict[str, float] = field(default_factory=dict)

    def severity(self, text: str | None) -> float:
        """Expected grade: the lowest grade plus each step up times the chance that the grade lies above it."""
        if not self.grades:
            return 0.0
        score = sum(self.weights[w] for w in self.weights.keys() & set(WORD.findall((text or "").lower())))
        above = 1 / (1 + np.exp(np.asarray(self.thresholds) - score))
        return float(self.grades[0] + np.diff(self.grades) @ above)


def labelled_sample(docs: DataFrame, labels: DataFrame, grade_col: str, per_grade: int) -> DataFrame:
    """Up to ``per_grade`` labelled documents of each grade, picked by a hash of the id.

    Only ids are ranked, each grade in ``PARTS`` parts, so that Spark applies
    the rank limit before the shuffle and no task gets a whole grade; texts are
    read for the chosen documents alone.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    order = Window.partitionBy("grade", part).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labels.select("doc_id", F.col(grade_col).cast("int").alias("grade"))
        .where("doc_id is not null and grade is not null")
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= max(1, per_grade // PARTS))
        .select("doc_id", "grade")
    )
    return docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id").select("grade", "text")


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        words = [sorted(set(WORD.findall((t or "").lower()))) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(words, pa.list_(pa.string()))], ["grade", "words"])


def fit(sample: DataFrame, min_docs: int = 5, penalty: float = 1e-3, steps: int = 200) -> OrdinalModel:
    """Fit the regression on a bounded sample (``grade``, ``text``).

    The features are the distinct words found in ``min_docs`` sampled documents
    or more.  Each threshold is a logistic regression of "the grade lies
    above", all with the same word weights; an L1 penalty sets the weights of
    words that tell nothing to zero.  No sample, or one grade alone, gives a
    model that returns that grade (0 without a sample) for every text.
    """
    rows = sample.mapInArrow(_distinct_words, "grade int, words array<string>").toArrow()
    y = rows["grade"].to_numpy()
    grades = np.unique(y).tolist()
    if len(grades) < 2:
        return OrdinalModel(grades, [])
    lists = rows["words"].combine_chunks()
    coded = lists.flatten().dictionary_encode()
    words, column = coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy()
    row = np.repeat(np.arange(len(rows)), lists.value_lengths().to_numpy())
    common = np.bincount(column, minlength=len(words)) >= min_docs
    renumbered = np.cumsum(common) - 1
    row, column, words = row[common[column]], renumbered[column[common[column]]], words[common]
    # Each grade weighs the same, whatever its share of the sample.
    share = {g: 1 / (len(grades) * (y == g).sum()) for g in grades}
    weight = np.array([share[g] for g in y])
    above = np.stack([y > g for g in grades[:-1]]).astype(float)
    w, theta, rate = np.zeros(len(words)), np.zeros(len(grades) - 1), 1.0
    w_ahead, theta_ahead, momentum = w, theta, 1.0

    def loss(w: np.ndarray, theta: np.ndarray) -> tuple[float, np.ndarray]:
        margin = np.bincount(row, w[column], len(rows)) - theta[:, None]
        return float(((np.logaddexp(0, margin) - above * margin) * weight).sum()), margin

    for _ in range(steps):
        now, margin = loss(w_ahead, theta_ahead)
        error = (1 / (1 + np.exp(-margin)) - above) * weight
        slope, slope_theta = np.bincount(column, error.sum(0)[row], len(words)), -error.sum(1)
        while True:
            moved = w_ahead - rate * slope
            w_new = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
            theta_new = theta_ahead - rate * slope_theta
            dw, dt = w_new - w_ahead, theta_new - theta_ahead
            bound = now + dw @ slope + dt @ slope_theta + (dw @ dw + dt @ dt) / (2 * rate)
            if loss(w_new, theta_new)[0] <= bound + 1e-12:
                break
            rate /= 2
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = (momentum - 1) / following
        w_ahead, theta_ahead = w_new + ahead * (w_new - w), theta_new + ahead * (theta_new - theta)
        w, theta, momentum = w_new, theta_new, following
    kept = np.flatnonzero(w)
    return OrdinalModel(grades, np.sort(theta).tolist(), dict(zip(words[kept].tolist(), w[kept].tolist(), strict=True)))


def severities(docs: DataFrame, model: OrdinalModel, column: str = "severity") -> DataFrame:
    """``docs`` with the expected severity of each whole text as a last column ``column`` (replaced if present).

    A null or empty text has the severity of a text without any known word.
    """

    score = F.udf(model.severity, "double", useArrow=True)
    return docs.select(*[docs[c] for c in docs.columns if c.lower() != column.lower()], score(docs["text"]).alias(column))


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, grade_col: str = "toxic", per_grade: int = 2000) -> DataFrame:
    """``docs`` with their expected severity, after fitting on up to ``per_grade`` documents of each grade in ``labels``.

    ``labelled`` holds the texts that ``labels`` speaks of.  Where one document
    has several labels, the highest grade counts; null grades do not.
    """
    return severities(docs, fit(labelled_sample(labelled, labels, grade_col, per_grade)))
