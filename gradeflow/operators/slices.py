"""Ordered state over tables in which one key may hold most rows.

A window over a key puts all its rows in one task.  Here a table is cut by range
into slices of its key and order, so a hot key spreads over several slices and
rows that are equal in both stay together.  Each slice works on its own; what
its first key needs from earlier slices is at most one row for each slice, which
is joined back.  ``running_totals`` carries sums this way, ``latest_unlike`` the
last rows seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gradeflow.session import checkpoint_dir


def _sliced(df: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed, so a task that runs again finds its rows under the same slice number.
    return (df.repartitionByRange(slices, *by, *order).withColumn("_slice", F.spark_partition_id())
            .checkpoint(eager=True))


def running_totals(df: DataFrame, order: list[str], totals: dict[str, str], by: tuple[str, ...] = ()) -> DataFrame:
    """Add the running total of each column named in ``totals`` (new name -> column) within ``by``.

    A row's total holds the rows before it in ``order`` and its own; rows equal
    in ``order`` are added one after the other.  Keys must not be NULL.
    """
    rows = _sliced(df, list(by), order)
    inside = Window.partitionBy("_slice", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("_slice", *by).agg(*(F.sum(c).alias(f"_{name}") for name, c in totals.items()))
    # Only the first key of a slice can have earlier slices: at most one row a slice.
    before = (sums.withColumns({f"_{name}": F.sum(f"_{name}").over(earlier) for name in totals})
              .where(F.col(f"_{next(iter(totals))}").isNotNull()))
    rows = rows.withColumns({name: F.sum(c).over(inside) for name, c in totals.items()})
    rows = rows.join(F.broadcast(before), ["_slice", *by], "left")
    return rows.withColumns({name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in totals}).select(
        *df.columns, *totals)


def _trail(df: DataFrame, within: WindowSpec, kind: str) -> DataFrame:
    """Add ``_last``, the row before, ``_other``, the last row of another kind than this row,
    and ``_second``, the last row of another kind than ``_last``; rows are in the column ``row``."""
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_last", F.lag("row").over(within))
    turn = F.when(F.col(f"_last.{kind}") != F.col(f"row.{kind}"), F.col("_last"))
    df = df.withColumn("_turn", turn).withColumn("_other", F.last("_turn", ignorenulls=True).over(upto))
    return df.withColumn("_second", F.lag("_other").over(within))


def _unlike(last: str, second: str, kind: str) -> Column:
    return F.when(F.col(f"{last}.{kind}") != F.col(f"row.{kind}"), F.col(last)).otherwise(F.col(second))


def latest_unlike(df: DataFrame, by: str, at: str, kind: str, ties: list[Column], name: str = "previous") -> DataFrame:
    """Add ``name``: the latest row of the same ``by`` with a smaller ``at`` and another ``kind``, as a struct.

    Of several at the same moment, the last in the order of ``ties`` counts.
    It is NULL where there is none, however far back.  ``by``, ``at`` and
    ``kind`` must not be NULL.
    """
    rows = _sliced(df.select(F.struct(*df.columns).alias("row"), F.col(by).alias("_by"), F.col(at).alias("_at")),
                   ["_by"], ["_at"])
    ties = [F.col("row")[c] if isinstance(c, str) else c for c in ties]
    inside = Window.partitionBy("_slice", "_by").orderBy("_at", *ties)
    seen = _trail(rows, inside, kind)
    # A slice hands on its last row and the last one of another kind.
    ends = (seen.withColumn("_next", F.lead("_at").over(inside)).where("_next IS NULL")
            .withColumn("_slices", F.count(F.lit(1)).over(Window.partitionBy("_by"))).where("_slices > 1")
            .select("_slice", "_by", F.posexplode(F.array("_other", "row")).alias("_place", "row")).where("row IS NOT NULL"))
    first = F.row_number().over(Window.partitionBy("_by", "_slice").orderBy("_place"))
    # As in running_totals, at most one row a slice.
    before = (_trail(ends, Window.partitionBy("_by").orderBy("_slice", "_place"), kind)
              .withColumn("_first", first).where("_first = 1 AND _last IS NOT NULL")
              .select("_slice", "_by", F.col("_last").alias("_early"), F.col("_second").alias("_earlier")))
    # Rows of one moment all see what its first row sees.
    moment = Window.partitionBy("_slice", "_by", "_at").orderBy(*ties).rowsBetween(Window.unboundedPreceding, 0)
    seen = seen.select("_slice", "_by", "row", F.first("_last").over(moment).alias("_last"),
                       F.first("_second").over(moment).alias("_second"))
    found = F.coalesce(_unlike("_last", "_second", kind), _unlike("_early", "_earlier", kind))
    return seen.join(F.broadcast(before), ["_slice", "_by"], "left").select("row.*", found.alias(name))
