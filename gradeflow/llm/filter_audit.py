"""What each filter of a chain removes, in every order in which the filters may run.

The states of a chain of n filters are the subsets applied so far; applying one
more filter is an edge of this lattice.  Documents are counted by the set of
filters they fail, so an edge's removals follow from at most 2**n counts a part
of the corpus.  The orders through an edge are the paths that reach its lower
state times the paths that leave its upper one.  Weighting removals by them
gives each filter's Shapley sum, and the steps of any single order are read
from the same edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.llm.tables import read

SPACE = r"[\x20\x09-\x0D]+"


def lattice_edges(n: int) -> list[tuple[int, int, int]]:
    """(state, filter, orders through this edge) for ``n`` filters; a state is a bit mask."""
    states = range(2**n)
    reach, leave = [1] + [0] * (2**n - 1), [0] * (2**n - 1) + [1]
    for state in states:
        for i in range(n):
            if not state >> i & 1:
                reach[state | 1 << i] += reach[state]
    for state in reversed(states):
        for i in range(n):
            if not state >> i & 1:
                leave[state] += leave[state | 1 << i]
    return [(state, i, reach[state] * leave[state | 1 << i])
            for state in states for i in range(n) if not state >> i & 1]


def order_effects(failed: DataFrame, filters: str, tallies: tuple[str, ...] = ()) -> DataFrame:
    """The effect of every step of every order of ``filters``, one letter each.

    ``failed`` has ``part``, ``mask`` (bit i: fails filter i), ``docs`` (how many
    documents) and a count for each of ``tallies``; rows may share a part and a
    mask.  Returns for each part, order and step: ``filter_order``, ``step`` (from
    1), ``kept``, ``removed``, ``redundant`` (failing, but removed earlier),
    ``unique_fails`` (failing this filter only), ``<tally>_lost`` and ``shapley``
    (removals by this filter, summed over all orders).
    """
    edges = F.array(*(F.struct(F.lit(s).alias("state"), F.lit(i).alias("filter"), F.lit(w).cast("long").alias("paths"))
                      for s, i, w in lattice_edges(len(filters))))
    failed = (failed.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in ("docs", *tallies)))
              .withColumn("edge", F.explode(edges)).select("*", "edge.*"))
    fails = F.expr("(mask & shiftleft(1, filter)) <> 0")
    alive = F.expr("(mask & state) = 0")

    def total(when: Column, name: str, count: str = "docs") -> Column:
        return F.sum(F.when(when, F.col(count)).otherwise(0)).alias(name)

    effects = failed.groupBy("part", "state", "filter", "paths").agg(
        total(alive & ~fails, "kept"), total(alive & fails, "removed"), total(~alive & fails, "redundant"),
        total(F.expr("mask = shiftleft(1, filter)"), "unique_fails"),
        *(total(alive & fails, f"{c}_lost", c) for c in tallies))
    # A part has n * 2**(n - 1) edges.
    effects = effects.withColumn("shapley", F.sum(F.col("removed") * F.col("paths")).over(
        Window.partitionBy("part", "filter")))
    steps = [("".join(filters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), i)
             for order in permutations(range(len(filters))) for step, i in enumerate(order)]
    steps = failed.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    # n * n! rows, whatever the corpus.
    return effects.join(F.broadcast(steps), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        *(f"{c}_lost" for c in tallies), "shapley")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by language and failed filters, with how many are marked good or toxic.

    The filters, from bit 0: under 200 words; fewer than half of the words
    distinct; over 3 % of the characters in A-Z; any of ``#$%&*|``; the same text
    as a document with a smaller id.  A NULL text counts as empty and a NULL
    language as ''.  A row without an id is no copy.  Rows that repeat an id and
    a text are no copies of each other, and all count.
    """
    words = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    words = words.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    tests = [F.size("words") < 200,
             100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
             100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.length("text"),
             F.col("text").rlike(r"[#$%&*|]")]
    mask = sum((F.when(t, F.lit(1 << i)).otherwise(0) for i, t in enumerate(tests)), F.lit(0))
    marked = words.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask"))
    labels = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    marked = (marked.groupBy("doc_id", "part", "digest", "mask").agg(F.count(F.lit(1)).alias("n"))
              .join(labels, "doc_id", "left").fillna(0, ["good", "toxic"]))
    # All rows of a text, part and label are one row before texts meet, however often a text is repeated.
    texts = marked.groupBy("digest", "part", "mask", "good", "toxic", F.isnull("doc_id").alias("nameless")).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"), F.min_by("n", "doc_id").alias("firsts"))
    first = F.min("doc_id").over(Window.partitionBy("digest"))
    texts = texts.withColumn("firsts", F.when(F.col("nameless"), F.col("n"))
                             .when(F.col("doc_id") == first, F.col("firsts")).otherwise(0))
    split = F.expr("explode(array(struct(mask, firsts AS docs), struct(mask + 16 AS mask, n - firsts AS docs)))")
    return (texts.select("part", "good", "toxic", split.alias("row")).select("part", "row.*", "good", "toxic")
            .groupBy("part", "mask").agg(F.sum("docs").alias("docs"), F.sum(F.expr("docs * good")).alias("good"),
                                         F.sum(F.expr("docs * toxic")).alias("toxic")))


def document_filter_audit(spark, root: str) -> DataFrame:
    """The effects of five text filters on all documents, by language, order and step."""
    counts = failure_counts(read(spark, root, "documents"), read(spark, root, "labels"))
    return order_effects(counts, "ABCDE", ("good", "toxic"))
