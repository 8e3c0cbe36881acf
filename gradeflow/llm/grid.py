"""Embeddings on an integer grid, where sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grid values further from 0 count as this far.
FURTHEST = 2**26


def on_grid(vectors: DataFrame, steps: int, offset: int = 0) -> DataFrame:
    """``vec_id`` and ``x``, each component as floor(steps * component) + offset.

    Rows whose ``embedding`` is NULL or holds NULL or non-finite components go.
    """
    finite = F.expr("""embedding IS NOT NULL AND
        forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('infinity'))""")

    def cell(c: Column) -> Column:
        inside = F.greatest(F.least(steps * c.cast("double"), F.lit(float(FURTHEST))), F.lit(-float(FURTHEST)))
        return F.floor(inside) + offset

    return vectors.where(finite).select("vec_id", F.transform("embedding", cell).alias("x"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int, fill: int = 0) -> np.ndarray:
    """The lists of a column as rows of ``width`` numbers; short ones end with ``fill``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(len(column), width)
    out = np.full((len(column), width), fill, flat.dtype)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def lists(rows: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1)))
