"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1.  Three letters in a row are bound
by multiplying their vectors, each rotated by its place; a text's profile is
the bundle (sum) of its letter triples, and a language's prototype is the
bundle of its texts' profiles of unit length.  The prediction is the language
whose prototype has the highest cosine with the text's profile.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.stages import schema_with
from gradeflow.llm.tables import read

DIMENSIONS = 1024
TEXTS_PER_LANGUAGE = 5_000  # About as many texts of each language make its prototype.
_TOGETHER = 128  # Texts whose triples are bound at once.


@lru_cache(1)
def _letters() -> np.ndarray:
    """Each letter's own code point, and 0 for anything else."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)], np.uint64)


@lru_cache(100_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def triples(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter triples of a text, packed in 63 bits, and their counts.

    Runs of other characters count as one gap, which also stands at both ends.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.concatenate([[0], _letters()[codes], [0]]).astype(np.uint64)
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    if len(codes) < 3:
        return codes[:0], np.empty(0, np.int64)
    shift = np.uint64(21)
    return np.unique((codes[:-2] << shift | codes[1:-1]) << shift | codes[2:], return_counts=True)


def bound(packed: np.ndarray) -> np.ndarray:
    """The vector of each letter triple."""
    out = np.ones((len(packed), DIMENSIONS), np.int8)
    for place in range(3):
        codes, at = np.unique((packed >> np.uint64(21 * place)) & np.uint64(2**21 - 1), return_inverse=True)
        table = np.array([np.roll(_letter_vector(c), place) for c in codes.tolist()], np.int8)
        out *= table[at]
    return out


def profiles(texts: list[str | None]) -> np.ndarray:
    """Profiles of unit length; all zero for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(texts), _TOGETHER):
        found = [triples(t) for t in texts[start:start + _TOGETHER]]
        every = np.unique(np.concatenate([f[0] for f in found]))
        if not len(every):
            continue
        counts = np.zeros((len(found), len(every)), np.float32)
        for row, (packed, count) in zip(counts, found):
            row[np.searchsorted(every, packed)] = count
        for part in range(0, len(every), 8192):
            out[start:start + len(found)] += counts[:, part:part + 8192] @ bound(
                every[part:part + 8192]).astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, profile in zip(batch["lang"].to_pylist(), profiles(batch["text"].to_pylist())):
            total[lang] = total.get(lang, 0) + profile.astype(float)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.string()), pa.array([v for v in total.values()], pa.list_(pa.float64()))],
        ["lang", "bundle"])


def fit_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Names and unit prototypes of the languages in ``docs`` (``text``, ``lang``).

    Rows without a language or text teach nothing.  About
    ``TEXTS_PER_LANGUAGE`` texts of each language are read, chosen by hash.
    """
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return [], np.zeros((0, DIMENSIONS), np.float32)
    count = F.create_map(*(F.lit(x) for pair in counts.items() for x in pair))[F.col("lang")]
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(2**31)) < TEXTS_PER_LANGUAGE * 2.0**31 / count)
    sums = (chosen.mapInArrow(_bundles, "lang string, bundle array<double>")
            .select("lang", F.posexplode("bundle").alias("place", "part"))
            .groupBy("lang", "place").agg(F.sum("part").alias("part")).toPandas())
    table = sums.pivot(index="lang", columns="place", values="part").sort_index()
    prototypes = table.to_numpy()
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    return list(table.index), prototypes.astype(np.float32)


def predict_language(docs: DataFrame, names: list[str], prototypes: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with its prototype (0 to 1).

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text when no language was learned.  Ties go to the first name.
    """
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = profiles(batch["text"].to_pylist())
            likeness = own @ prototypes.T if names else np.zeros((len(own), 1), np.float32)
            best = likeness.argmax(1) if len(own) else np.empty(0, int)
            known = own.any(1) & bool(names)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns,
                 pa.array([names[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                 pa.array([float(min(max(r[b], 0), 1)) if k else 0.0 for r, b, k in zip(likeness, best, known)],
                          pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])
    return docs.mapInArrow(run, schema_with(docs, "lang_pred string, score double"))


def document_languages(spark, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read(spark, root, "documents")
    names, prototypes = fit_languages(docs.where(~held_out))
    found = predict_language(docs.select("doc_id", "text"), names, prototypes)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
