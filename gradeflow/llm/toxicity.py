"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

A text's features are its distinct words and their 4- and 5-byte beginnings,
hashed.  One weight vector serves all grades; ordered thresholds cut its score:
P(grade > k) = sigmoid(score - threshold_k).  The expected severity is the sum
of these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.features import (descend, hashed, labelled_sample, presence, telling_features,
                                    words_of)
from gradeflow.llm.stages import schema_with
from gradeflow.llm.tables import read

MAX_LABELLED = 20_000  # Labelled documents that the fit reads at most.
MAX_FEATURES = 1_000
GRADES = 4  # none, mild, moderate, severe
LEAST = 0.3  # Probability of a grade above none from which a text counts as toxic.


def severity_features(text: str | None) -> np.ndarray:
    words = words_of(text)
    return hashed(words | {w[:4] + b"~" for w in words} | {w[:5] + b"~" for w in words})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class SeverityModel:
    """Weights of the chosen hash buckets and the ordered thresholds between grades."""
    chosen: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, found: list[np.ndarray]) -> np.ndarray:
        """P(grade > k) of each text, one column per threshold."""
        score = presence(found, self.chosen) @ self.weights
        return _sigmoid(score[:, None] - self.thresholds[None, :])


def grades_from_flags(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Turn 0/1 labels into grades: toxic texts by how many telling features they hold.

    A feature tells when it is ten times as frequent in toxic texts; the texts'
    counts are cut into equal thirds.
    """
    grades = np.zeros(len(toxic), int)
    if 0 < toxic.sum() < len(toxic):
        telling = rows[toxic == 1].mean(0) > 10 * rows[toxic == 0].mean(0)
        count = rows[toxic == 1][:, telling].sum(1)
        cuts = np.quantile(count, np.arange(1, GRADES - 1) / (GRADES - 1))
        grades[toxic == 1] = 1 + (count[:, None] > cuts[None, :]).sum(1)
    return grades


def fit_ordinal(rows: np.ndarray, grades: np.ndarray, levels: int, steps: int = 800
                ) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of the grades."""
    n = max(len(rows), 1)

    def thresholds(cuts):
        return np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))

    def gradient(weights, _):
        w, cuts = weights
        theta = thresholds(cuts)
        edge = np.concatenate([[-np.inf], theta, [np.inf]])
        score = rows @ w
        up, low = _sigmoid(edge[grades + 1] - score), _sigmoid(edge[grades] - score)
        p = np.maximum(up - low, 1e-9)
        d_up, d_low = up * (1 - up) / p, low * (1 - low) / p
        g_theta = (np.bincount(grades, -d_up, levels)[:levels - 1]
                   + np.bincount(grades, d_low, levels)[1:]) / n
        g_tail = np.cumsum(g_theta[::-1])[::-1]
        return [rows.T @ ((d_up - d_low) / n).astype(np.float32) + 1e-5 * w,
                np.concatenate([g_tail[:1], g_tail[1:] * np.exp(cuts[1:])])]
    start = [np.zeros(rows.shape[1], np.float32), np.concatenate([[1.0], np.zeros(levels - 2)])]
    w, cuts = descend(gradient, start, steps, 0.05)
    return w, thresholds(cuts)


def fit_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) and the texts they name."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels,
                             lambda text: {"features": severity_features(text)},
                             "features array<int>", MAX_LABELLED)
    toxic = sample["label"].to_numpy()
    chosen = telling_features(sample["features"], toxic, MAX_FEATURES)
    rows = presence([f.values.to_numpy() for f in sample["features"]], chosen)
    weights, thresholds = fit_ordinal(rows, grades_from_flags(rows, toxic), GRADES)
    return SeverityModel(chosen, weights, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (0 to 3, expected) and ``toxic`` (grade 0 is exceeded with probability ``LEAST``).

    Every row stays, with the columns it has; columns of these two names are
    replaced.  A NULL or empty text has no features and is scored as such.
    """
    docs = docs.drop("severity", "toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = model.above([severity_features(t.as_py()) for t in batch["text"]])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(1).astype(float)), pa.array(above[:, 0] >= LEAST)],
                [*batch.schema.names, "severity", "toxic"])
    return docs.mapInArrow(run, schema_with(docs, "severity double, toxic boolean"))


def document_toxicity(spark, root: str) -> DataFrame:
    """Expected severity and toxic flag of every document."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    return score_severity(docs, fit_severity(docs, labels)).drop("text")
