"""Whitening of embeddings with a covariance weighted by multiplicity.

Equal grid vectors are one row with a count.  Means are exact integer sums;
the covariance is a matrix product of centred vectors, scaled by the counts,
summed over tasks.  Its eigenvectors whiten every distinct vector once, and a
join gives the result back to all rows.  Only sums leave the tasks: one value
for each pair of dimensions, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.grid import lists, matrix, on_grid
from gradeflow.llm.stages import stored
from gradeflow.llm.tables import read

OFFSET = 1_000_000
# Components with less than this share of the variance are rounding noise.
LEAST_SHARE = 1e-12


def _sums(vectors: DataFrame, column: str, width: int, kind: str) -> list:
    """Weighted sums of ``column`` by dimension; those of whole numbers are exact."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = batch["weight"].to_numpy() @ matrix(batch[column], width, OFFSET)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(sums)], ["dim", "v"])

    parts = vectors.select(column, "weight").mapInArrow(add_up, f"dim bigint, v {kind}")
    exact = F.col("v").cast("decimal(38,0)") if kind == "bigint" else F.col("v")
    return [v for _, v in sorted(parts.groupBy("dim").agg(F.sum(exact)).collect())]


def _covariance(vectors: DataFrame, column: str, centre: list[np.ndarray], total: int) -> np.ndarray:
    """Weighted covariance of ``column``, divisor ``total``; the parts of ``centre`` are taken off first."""
    width = len(centre[0])
    upper = np.triu_indices(width)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch[column], width, OFFSET)
            for part in centre:
                x = x - part
            scatter += x.T @ (x * batch["weight"].to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(scatter[upper])], ["cell", "v"])

    sums = (vectors.select(column, "weight").mapInArrow(products, "cell bigint, v double")
            .groupBy("cell").agg(F.sum("v")).collect())
    out = np.zeros((width, width))
    for cell, value in sums:
        i, j = upper[0][cell], upper[1][cell]
        out[i, j] = out[j, i] = value / total
    return out


def _project(whole: np.ndarray, rest: np.ndarray, total: int, axes: np.ndarray):
    """Whitened coordinates and exact deviation of each distinct vector; the mean is whole + rest / total."""
    def deviations(x: np.ndarray) -> list[Decimal | None]:
        if (total * (float(np.abs(x).max(initial=0)) + 1)) ** 2 * len(whole) < 2**62:
            return [Decimal(v) for v in ((total * x - rest) ** 2).sum(1).tolist()]
        found = (sum((total * v - r) ** 2 for v, r in zip(row, rest.tolist())) for row in x.tolist())
        return [Decimal(v) if v < 10**38 else None for v in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], len(whole), OFFSET) - whole
            yield pa.RecordBatch.from_arrays(
                [batch["k1"], batch["k2"], batch["weight"], pa.array(deviations(x), pa.decimal128(38, 0)),
                 lists((x - rest / total) @ axes)], ["k1", "k2", "weight", "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, most: int = 32, steps: int = 64, copies_count: bool = True) -> DataFrame:
    """Whitened coordinates of every usable row of ``vectors`` (``vec_id``, ``embedding``).

    Each component c becomes x = floor(steps * c) + 1,000,000.  The covariance is
    fitted over all rows or, unless ``copies_count``, over distinct vectors.
    Returns per row: ``vec_id``; ``n``, the size of the fit list; ``deviation``,
    the sum over dimensions of (n * x - S)**2 with S the sums over the fit list
    (exact; NULL from 38 digits up); ``whitened``, at most ``most`` coordinates on
    unit eigenvectors by falling eigenvalue, over its root; ``explained``, each
    one's share of the variance; ``identity_error``, the largest entry by which
    the covariance of ``whitened``, measured over the fit list, misses the identity.

    Rows whose vector is NULL or holds NULL or non-finite components are left
    out.  Shorter vectors count as ending in zeros.  Coordinates without
    variance are 0.
    """
    spark = vectors.sparkSession
    keys = [F.xxhash64(F.lit(seed), "x").alias(f"k{seed}") for seed in (1, 2)]
    rows = on_grid(vectors, steps, OFFSET)
    weight = F.count(F.lit(1)) if copies_count else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("x").agg(weight.alias("weight")).select("x", "weight", *keys), "distinct")
    total, width = distinct.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not width:
        return spark.createDataFrame([], "vec_id bigint, n bigint, deviation decimal(38,0), whitened array<double>, "
                                         "explained array<double>, identity_error double")

    sums = [divmod(int(s), total) for s in _sums(distinct, "x", width, "bigint")]
    whole, rest = np.array(sums).T
    covariance = _covariance(distinct, "x", [whole, rest / total], total)
    trace = float(np.trace(covariance))
    values, axes = (a[..., ::-1][..., :most] for a in np.linalg.eigh(covariance))
    varied = values > LEAST_SHARE * trace
    scaled = axes * np.where(varied, 1 / np.sqrt(np.where(varied, values, 1)), 0)
    white = stored(distinct.mapInArrow(
        _project(whole, rest, total, scaled),
        "k1 bigint, k2 bigint, weight bigint, deviation decimal(38,0), whitened array<double>"), "white")
    means = np.array(_sums(white, "whitened", len(values), "double")) / total
    error = np.abs(_covariance(white, "whitened", [means], total) - np.diag(varied.astype(float))).max()
    explained = np.where(varied, values / trace, 0) if trace else np.zeros(len(values))
    return rows.select("vec_id", *keys).join(white, ["k1", "k2"]).select(
        "vec_id", F.lit(total).cast("long").alias("n"), "deviation", "whitened",
        F.lit(explained.tolist()).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark, root: str) -> DataFrame:
    """All embeddings on the 32 widest components, one row for each vector and component.

    ``deviation`` is NULL where it exceeds a BIGINT.
    """
    white = whiten(read(spark, root, "embeddings"))
    return white.select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n",
        F.expr("try_cast(deviation AS BIGINT)").alias("deviation"),
        F.col("value").alias("whitened"), F.element_at("explained", F.col("place") + 1).alias("explained"),
        "identity_error")
