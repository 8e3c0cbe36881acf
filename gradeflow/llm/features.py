"""Hashed word features of texts and the bounded labelled samples that classifiers learn from."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPACE = 2**20  # Hash buckets.
_SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def words_of(text: str | None) -> set[bytes]:
    """The distinct lower-case words of a text, split at white space and ASCII punctuation."""
    return set((text or "").lower().encode("utf-8", "surrogatepass").translate(_SPACES).split())


def hashed(words) -> np.ndarray:
    """The sorted distinct hash buckets of byte strings."""
    return np.unique(np.fromiter(map(crc32, words), np.int64) % SPACE).astype(np.int32)


def labelled_sample(docs: DataFrame, labels: DataFrame, describe: Callable[..., dict], kinds: str,
                    max_rows: int) -> pa.Table:
    """What ``describe`` makes of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``label``; ``describe`` gets the other columns
    of a document by name.  Returns ``label`` and the columns of the DDL string ``kinds``.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
              .select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    # At most ``max_rows`` pairs of numbers are broadcast.
    rows = docs.join(F.broadcast(chosen), "doc_id").drop("doc_id")
    schema = to_arrow_schema(StructType.fromDDL(f"label int, {kinds}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [{"label": row.pop("label"), **describe(**row)} for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(out, schema)
    return rows.mapInArrow(run, f"label int, {kinds}").toArrow()


def telling_features(features: pa.ChunkedArray, label: np.ndarray, keep: int, least: int = 5) -> np.ndarray:
    """The ``keep`` buckets, each in ``least`` texts or more, most associated with a 0/1 label."""
    lists = features.combine_chunks()
    flat = lists.flatten().to_numpy()
    own = np.repeat(label, lists.value_lengths().to_numpy())
    total = np.bincount(flat, minlength=SPACE).astype(float)
    ones = np.bincount(flat[own == 1], minlength=SPACE)
    rate = label.mean() if len(label) else 0.0
    gap = np.abs(ones - total * rate) / np.sqrt(np.maximum(total, 1))
    gap[total < least] = 0
    best = np.argsort(-gap, kind="stable")[:keep]
    return np.sort(best[gap[best] > 0])


def presence(lists: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """One row per text and one column per chosen bucket: 1 where the text holds it."""
    out = np.zeros((len(lists), len(chosen)), np.float32)
    if len(chosen):
        for row, found in zip(out, lists):
            at = np.searchsorted(chosen, found)
            at[at == len(chosen)] = 0
            row[at[chosen[at] == found]] = 1
    return out


def descend(gradient: Callable[[list[np.ndarray], int], list[np.ndarray]], weights: list[np.ndarray],
            steps: int, rate: float) -> list[np.ndarray]:
    """Adam over ``steps`` calls of ``gradient(weights, step)``."""
    first = [np.zeros_like(w) for w in weights]
    second = [np.zeros_like(w) for w in weights]
    for t in range(1, steps + 1):
        for w, g, m, v in zip(weights, gradient(weights, t - 1), first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return weights
