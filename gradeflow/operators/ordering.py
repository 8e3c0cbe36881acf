"""Row positions and top-k per group without funnelling a group into one task.

``number_rows`` gives every row its 1-based place in a sort order, globally or
within groups.  A plain ``row_number()`` over an unpartitioned window moves the
whole result to one partition, and one over a partitioned window puts a hot
group in one task.  Instead the rows are range-partitioned on the group and
sort keys (so a hot group spreads over many partitions), numbered inside each
partition, and shifted by the counts of the same group in earlier partitions.
The tagged rows are checkpointed first, so the tags stay fixed if a task is
recomputed after an executor is lost.

``top_per_group`` keeps the first ``k`` rows per group; Spark plans the
``row_number() <= k`` filter as a partial ``WindowGroupLimit`` before the
shuffle, so a hot group contributes at most ``k`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.session import checkpoint_dir


def _sort_columns(order: list[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: list[Column | str], by: list[str] | tuple = (),
                name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name`` (BIGINT, from 1) numbering rows by ``order`` within groups ``by``.

    ``order`` should be a total order (end it with a unique key) so positions
    are reproducible.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    by = list(by)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in by] + _sort_columns(order)
    tagged = (df.repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    summary = tagged.groupBy("_part", *by).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # At most one summary row per (partition, group); the running count over a
    # group's partitions gives the offset of that group's slice.
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    summary = summary.drop("_n")
    if not by:
        # At most one row per partition: a proven bound.
        summary = F.broadcast(summary)
    s = summary.alias("_s")
    t = tagged.alias("_t")
    cond = [F.col("_t._part") == F.col("_s._part")]
    cond += [F.col(f"_t.{c}").eqNullSafe(F.col(f"_s.{c}")) for c in by]
    joined = t.join(s, cond, "inner")
    out_cols = [F.col(f"_t.{c}") for c in df.columns]
    position = (F.col("_t._row") - F.col("_s._first") + F.col("_s._offset") + 1).cast("bigint")
    return joined.select(*out_cols, position.alias(name))


def top_per_group(df: DataFrame, by: list[str], order: list[Column | str], k: int,
                  name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k in ``name`` (INT)."""
    w = Window.partitionBy(*by).orderBy(*_sort_columns(order))
    return (df.withColumn(name, F.row_number().over(w))
              .where(F.col(name) <= k)
              .withColumn(name, F.col(name).cast("int")))
