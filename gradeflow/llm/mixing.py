"""Mixing sources to target weights by whole copies and Pareto order sampling.

A source's rate is its target divided by its size.  Every document is taken
floor(rate) times; the rest of the target is a sample without replacement, in
which documents are ranked by their random odds divided by their inclusion odds
(Rosen, 1997) and taken from the top until the words still due are reached.

Inclusion chances differ: they grow with the logarithm of a document's words, so
that long documents, which teach more context, are repeated more often than
short ones.  Each source scales them so that the expected words meet its target;
a chance that would exceed 1 makes the document certain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.llm.stages import stored
from gradeflow.llm.tables import read

WORD = r"[^\x20\x09-\x0D]++"
RANK_RANGES = 4_096
WEIGHT_STEPS = 32  # Steps of weight between a number of words and its double.


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row for each source (``source``, ``source_size``).

    Sources in code point order, NULL last, weigh ``weights``, repeating, and
    share ``share`` times the total size.  No target exceeds ``most`` times its
    source's size; what is cut off is shared again by weight.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(every) - 1) % len(weights) + 1)
    sizes = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", most * F.col("source_size"))
    # Sources reach their cap in order of cap / weight; the level is the common
    # target per weight of those that never do.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = share * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    heavy = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    sizes = sizes.withColumn("level", left / heavy)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.coalesce(F.least("cap", level * F.col("weight")), "cap")
    return sizes.withColumn("target", target).select("source", "source_size", "target")


def pareto_rank(key: Column, chance: Column, seed: int) -> Column:
    """Random odds, fixed by ``key`` and ``seed``, divided by the odds of ``chance``."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + 0.5) / 2.0**53
    return (u / (1 - u)) / (chance / (1 - chance))


def _weight(size: Column) -> Column:
    return F.log2(size + 1)


def _rank(size: Column, scale: Column, seed: int) -> Column:
    """A document's place in its source's order; NULL if it is never sampled.

    Certain documents keep random places, before nearly all others.
    """
    chance = F.greatest(F.least(scale * _weight(size), F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.when((scale >= 0) & (size > 0), pareto_rank(F.col("doc_id"), chance, seed))


def _scales(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """(``source``, ``scale``): the inclusion chance of a document is ``scale`` times its weight, 1 at most.

    Documents are added up by steps of weight.  From the heaviest step on, those
    whose chance would exceed 1 are certain, and the others share what is due.
    """
    weight = _weight(F.col("size"))
    steps = (docs.where("size > 0").groupBy("source", F.floor(weight * WEIGHT_STEPS).alias("step"))
             .agg(F.sum("size").alias("words"), F.sum(F.col("size") * weight).alias("weighted"),
                  F.max(weight).alias("top")))
    lighter = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    heavier = Window.partitionBy("source").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("due") - F.coalesce(F.sum("words").over(heavier), F.lit(0))
    return (_with_source(steps, targets.where("due > 0").select("source", "due"))
            .withColumn("scale", F.greatest(left, F.lit(0.0)) / F.sum("weighted").over(lighter))
            # Where all are certain, the lightest step's scale makes them so.
            .groupBy("source").agg(F.coalesce(F.max_by("scale", F.when(F.expr("scale * top <= 1"), F.col("step"))),
                                              F.max("scale")).alias("scale")))


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 17) -> DataFrame:
    """One row per source that says which documents (``doc_id``, ``source``, ``size``) enter the mix.

    Columns: ``source``, ``source_size``, ``target``, ``whole`` (copies of every
    document), ``due`` (words that the sample adds), ``scale`` of the inclusion
    chances and ``cutoff``, the highest rank that is taken once more.
    """
    docs = docs.select("doc_id", "source", "size")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    due = F.col("target") - F.col("whole") * F.col("source_size")
    targets = stored(source_targets(sizes, weights, share, most).withColumn("whole", F.floor(rate + 1e-9))
                     .withColumn("due", F.when(due > 1e-6, due).otherwise(0.0)), "targets")
    targets = stored(_with_source(targets, _scales(docs, targets), "left"), "scales")
    ranked = (_with_source(docs, targets.select("source", "due", "scale"))
              .withColumn("rank", _rank(F.col("size"), F.col("scale"), seed)).where("rank IS NOT NULL")
              # The cutoff is near 1, where these ranges are narrow.
              .withColumn("range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_RANGES))
              .select("doc_id", "source", "size", "due", "rank", "range"))
    # Ranges of ranks are added up first, so that only the range in which a
    # source reaches its target is sorted.
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranked.groupBy("source", "range")
              .agg(F.sum("size").alias("words"), F.first("due").alias("due"), F.max("rank").alias("top"))
              .withColumn("taken", F.coalesce(F.sum("words").over(earlier), F.lit(0))).where("taken <= due"))
    ranges = stored(ranges.withColumn("crossing", F.expr("taken + words > due")), "ranges")
    whole = ranges.where("NOT crossing").select("source", F.col("top").alias("rank"))
    last = ranges.where("crossing").select("source", F.col("range").alias("last"), "taken")
    inside = Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    # The document that crosses the target enters if that comes nearer to it.
    edge = (_with_source(ranked, last).where("range = last")
            .withColumn("sum", F.col("taken") + F.sum("size").over(inside))
            .where(F.col("sum") - F.col("size") / 2 <= F.col("due")).select("source", "rank"))
    cutoffs = whole.union(edge).groupBy("source").agg(F.max("rank").alias("cutoff"))
    return stored(_with_source(targets, cutoffs, "left"), "mix")


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, NULL being a source of its own."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def with_copies(docs: DataFrame, plan: DataFrame, size: Column, seed: int = 17) -> DataFrame:
    """Add ``mix``, the row of a ``mixing_plan`` for the source, and ``copies``, how often each row enters the mix.

    ``size`` gives a row's words.  Other columns stay, but for any called
    ``mix`` or ``copies``.  Reruns agree.  A source's words differ from its
    target by half a document at most.  Documents without words are never
    sampled, only taken as whole copies; rows that repeat an id and a size are
    sampled together.
    """
    docs = docs.drop("mix", "copies")
    plan = plan.select(F.struct("*").alias("mix"))
    mixed = docs.join(plan, docs["source"].eqNullSafe(plan["mix.source"]))
    again = _rank(size, F.col("mix.scale"), seed) <= F.col("mix.cutoff")
    return mixed.withColumn("copies", (F.col("mix.whole") + F.coalesce(again, F.lit(False)).cast("int")).cast("int"))


def document_mix(spark, root: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    docs = read(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size"))
    docs = stored(docs, "sizes")
    return with_copies(docs, mixing_plan(docs), F.col("size")).select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("copies")).alias("taken"))
