"""A small table of bits that tells most rows without a partner, before a join has to shuffle them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of 64 bits that are sent to every task at most, whatever the number of ids.  With six million
# ids about a sixth of the other rows passes; with many more most do, which costs time only.
WORDS = 2**19


def _place(value: Column) -> tuple[Column, Column]:
    """The word and the bit in it that stand for a value."""
    hashed = F.xxhash64(value)
    return F.pmod(F.shiftright(hashed, 6), F.lit(WORDS)), hashed.bitwiseAND(F.lit(63)).cast("int")


def likely_among(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """All ``rows`` whose ``column`` is among ``ids`` (one column of its type), and a few others."""
    word, bit = _place(F.col(ids.columns[0]))
    held = (ids.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bit"))
            .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    word, bit = _place(F.col(column))
    return (rows.withColumn("_word", word).join(F.broadcast(held), "_word")
            .where(F.getbit("_bits", bit) == 1).select(*rows.columns))
