"""Bounded-memory frequent items (Misra-Gries summaries, merged across partitions).

Each partition keeps at most ``k`` counters.  Arrow batches are counted with
pandas and folded into the counters; whenever more than ``k`` remain, the
(k+1)-th largest count is subtracted from all and non-positive counters are
dropped.  Summaries are mergeable (Agarwal et al., "Mergeable Summaries",
PODS 2012): summing the per-partition counters and reducing once more keeps
every estimate within N / (k + 1) below the true count, where N is the number
of items.  The merge runs as an ordinary grouped aggregate over at most
``k`` rows per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def frequent_items(df: DataFrame, item: str, k: int) -> DataFrame:
    """Candidate heavy items with lower-bound counts: ``item``, ``est_count``.

    Every estimate is at most the true count and at least the true count
    minus N / (k + 1).
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            seen = batch[item].value_counts(dropna=False)
            counters = _reduce(counters.add(seen, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({item: counters.index.astype(object), "est_count": counters.values})

    schema = f"{item} string, est_count long"
    partial = df.select(F.col(item).cast("string").alias(item)).mapInPandas(summarize, schema)
    merged = partial.groupBy(item).agg(F.sum("est_count").alias("est_count"))
    # One more reduction: subtract the (k+1)-th largest merged count.
    order = Window.orderBy(F.col("est_count").desc(), F.col(item).asc())
    cut = (merged.withColumn("_r", F.row_number().over(order))
                 .where(F.col("_r") == k + 1).select(F.col("est_count").alias("_cut")))
    cut_value = F.coalesce(cut.select(F.max("_cut")).scalar(), F.lit(0))
    reduced = merged.withColumn("est_count", F.col("est_count") - cut_value)
    return reduced.where(F.col("est_count") > 0)
