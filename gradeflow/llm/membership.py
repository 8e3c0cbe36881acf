"""A Bloom filter of ids, to leave rows out before a join has to shuffle them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.shingles import mix

# The filter takes 8 MB, whatever the number of ids.  Up to some 10 million ids it
# passes few other rows; with many more it passes most, which costs time only.
BITS = 2**26
HASHES = 3


def _places(ids: pa.Array) -> np.ndarray:
    keys = ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return np.stack([mix(keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(BITS)
                     for seed in range(1, HASHES + 1)])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = np.unique(_places(batch.column(0)))
        words, starts = np.unique(places >> np.uint64(6), return_index=True)
        bits = np.uint64(1) << (places & np.uint64(63))
        held = np.bitwise_or.reduceat(bits, starts) if len(bits) else bits
        yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(held.view(np.int64))],
                                         ["word", "bits"])


def likely_among(column: str, ids: DataFrame) -> Column:
    """True for every value of ``column`` among ``ids`` (one BIGINT column without NULLs) and for a few others."""
    found = ids.mapInArrow(_words, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("b")).toArrow()
    held = np.zeros(BITS // 64, np.uint64)
    held[found["word"].to_numpy()] = found["b"].to_numpy().view(np.uint64)

    def test(values: pa.Array) -> pa.Array:
        places = _places(values.fill_null(0))
        hits = held[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)
        return pc.and_(pa.array(hits.all(0)), values.is_valid())

    # Only the ids go to Python; the rest of a row stays where it is.
    return F.arrow_udf(test, "boolean")(column)
