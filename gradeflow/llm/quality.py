"""Text quality by a factorisation machine.

The inputs are hashed words, structure statistics and the recorded length.
Pairwise interactions of all inputs have low-rank weights, so a row is scored
in linear time: the sum over pairs equals half of (square of the sum minus sum
of the squares), factor by factor.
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
MAX_WORDS = 500
RANK = 8
# Kinds of bytes whose shares describe a text.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"?-()", b"!", b"#$%&*@^~+=<>", b"|\\/_{}[]`",
         b" \t", b"\n\r"]
_KIND = np.zeros(256, np.uint8)
for _i, _bytes in enumerate(KINDS, 1):
    _KIND[list(_bytes)] = _i


def structure(text: str | None, recorded_length: int | None) -> list[float]:
    """Statistics of a text's make-up, each about 0 to 1."""
    data = (text or "").encode("utf-8", "surrogatepass")
    shares = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=len(KINDS) + 1) / max(len(data), 1)
    words, lines = data.split(), data.splitlines()
    return [*np.sqrt(shares[1:]),
            min(len(data) / max(len(words), 1) / 20, 2.0),
            len(set(words)) / max(len(words), 1),
            len(set(lines)) / max(len(lines), 1),
            np.log1p(len(words)) / 10,
            np.log1p(len(data) / max(len(lines), 1)) / 10,
            np.log1p(max(recorded_length or 0, 0)) / 10,
            float(recorded_length is None),
            float(not words)]


def _word_features(text: str | None) -> np.ndarray:
    return hashed(words_of(text))


@dataclass
class FactorisationMachine:
    """``bias + x.w + sum over pairs of x_i x_j v_i.v_j`` over inputs shifted and scaled first."""
    words: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    bias: np.ndarray
    linear: np.ndarray
    factors: np.ndarray

    def inputs(self, found: list[np.ndarray], stats: np.ndarray) -> np.ndarray:
        words = presence(found, self.words)
        words /= np.sqrt(np.maximum(words.sum(1, keepdims=True), 1))
        return np.hstack([words, ((stats - self.centre) / self.spread).astype(np.float32)])

    def score(self, x: np.ndarray) -> np.ndarray:
        return _logit(x, self.bias, self.linear, self.factors)


def _logit(x, bias, linear, factors):
    pairs = ((x @ factors)**2).sum(1) - (x**2 @ factors**2).sum(1)
    return bias[0] + x @ linear + 0.5 * pairs


def _probability(logit: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logit))


def fit_quality(docs: DataFrame, labels: DataFrame, steps: int = 1500) -> FactorisationMachine:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) and the ``text`` and ``n_chars`` they name."""
    sample = labelled_sample(
        docs.select("doc_id", "text", "n_chars"), labels,
        lambda text, n_chars: {"features": _word_features(text), "stats": structure(text, n_chars)},
        "features array<int>, stats array<double>", MAX_LABELLED)
    y = sample["label"].to_numpy()
    found = [f.values.to_numpy() for f in sample["features"]]
    stats = np.array(sample["stats"].to_pylist()).reshape(len(y), len(structure(None, None)))
    words = telling_features(sample["features"], y, MAX_WORDS)
    width = len(structure(None, None))
    centre = stats.mean(0) if len(y) else np.zeros(width)
    spread = stats.std(0) + 0.05 if len(y) else np.ones(width)
    rng = np.random.default_rng(0)
    size = len(words) + width
    model = FactorisationMachine(words, centre, spread, np.zeros(1, np.float32), np.zeros(size, np.float32),
                                 rng.normal(0, 0.01, (size, RANK)).astype(np.float32))
    if not len(y):
        return model
    x = model.inputs(found, stats)
    picks = rng.integers(0, len(y), (steps, min(512, len(y))))

    def gradient(weights, step):
        bias, linear, factors = weights
        rows, want = x[picks[step]], y[picks[step]]
        miss = ((_probability(_logit(rows, *weights)) - want) / len(rows)).astype(np.float32)
        summed = rows @ factors
        return [miss.sum(keepdims=True), rows.T @ miss + 1e-4 * linear,
                rows.T @ (miss[:, None] * summed) - factors * (rows**2).T.dot(miss)[:, None] + 1e-4 * factors]
    descend(gradient, [model.bias, model.linear, model.factors], steps, 0.01)
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add ``score``, the probability of label 1; rows and other columns stay as they are.

    A NULL text counts as empty; it and a NULL ``n_chars`` have inputs of their own.
    """
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lengths = batch["text"].to_pylist(), batch["n_chars"].to_pylist()
            score = np.empty(0)
            if texts:
                stats = np.array([structure(t, n) for t, n in zip(texts, lengths)])
                score = _probability(model.score(model.inputs([_word_features(t) for t in texts], stats)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score.astype(float))],
                                             [*batch.schema.names, "score"])
    return docs.mapInArrow(run, schema_with(docs, "score double"))


def document_quality(spark, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth of all documents whose labels the fit never
    reads; ``predicted`` is 1 from a score of 0.3 on.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read(spark, root, "documents").select("doc_id", "text", "n_chars")
    labels = read(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
