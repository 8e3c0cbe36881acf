"""Exact Jaccard join of documents on word n-grams by T-occurrence search.

Two documents link when their shingle sets overlap by at least ``percent`` of
their union.  Linked sets A and B share all but ``allowed(|A|)`` elements of
A, which drives every step:

1. Documents with equal sets form one class; only classes are compared.
2. A class with more than ``allowed`` shingles that no other class holds links
   with nothing.  Counting a fixed low range of the hash space settles this
   for most classes at a fraction of the shuffle.
3. Each remaining class keeps its ``allowed + 1`` rarest shingles (its short
   inverted lists).  Linked classes share one of these, and the place of the
   first one they share bounds how much they overlap, so each entry of a list
   allows partners up to a certain size only.  The components over entries that
   allow each other, called families, hold every link.
4. In each family an in-memory index answers one T-occurrence query per class
   by DivideSkip (Li, Lu and Lu, 2008): short lists are merged, long lists are
   probed by binary search for the few candidates left.

A family larger than one block is searched block by block, each together with
the same few pivot classes; afterwards only classes outside the family's main
component are searched against the blocks that hold one of their lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.llm.components import Forest, components
from gradeflow.llm.membership import likely_among
from gradeflow.llm.shingles import shingle_set
from gradeflow.llm.stages import stored
from gradeflow.llm.tables import read

# Shingle hashes below this share of the hash space are counted for all classes.
COUNTED_SHARE = 0.25
# Shingles of a family that one block holds: 8 bytes each.
BLOCK_SHINGLES = 2_000_000
# Classes of a family that join every block.
PIVOTS = 8
# Each range of set sizes ends at this many times its start.
SIZE_STEP = 1.05


def allowed(size, percent: int):
    """How many elements of a set of ``size`` a linked set may lack."""
    return size * (100 - percent) // 100


def _class_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _lists(sets: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    flat = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _sketches(width: int, percent: int):
    limit = np.uint64(int(COUNTED_SHARE * 2**64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, classes, low = batch["doc_id"], [], [], []
            for doc_id, text in zip(ids, batch["text"]):
                s = shingle_set(text.as_py(), width)
                keep = max(int(np.searchsorted(s, limit)), allowed(len(s), percent) + 1)
                sizes.append(len(s))
                classes.append(_class_id(s) if len(s) and doc_id.is_valid else None)
                low.append(s[:keep])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), _lists(low)],
                ["doc_id", "n_shingles", "cls", "low"])
    return run


def _whole_sets(width: int):
    """Attach each class's whole set; a row whose text is not of its class (a repeated id) goes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width) for t in batch["text"]]
            fits = pa.array([_class_id(s) == c.as_py() for s, c in zip(sets, batch["cls"])], pa.bool_())
            keep = ["cls", "family", "blocks"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), _lists(sets)], [*keep, "shingles"]).filter(fits)
    return run


def search(index_sets: list[np.ndarray], queries: list[int], percent: int,
           forest: Forest) -> list[tuple[int, int]]:
    """Links that join trees of ``forest``, found by one T-occurrence query per class.

    Links within a tree are skipped, since they join nothing.
    """
    sizes = np.array([len(s) for s in index_sets])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    everything = np.concatenate(index_sets)
    order = np.argsort(everything, kind="stable")
    tokens, starts = np.unique(everything[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    owner = owner[order]
    root = np.array([forest.find(i) for i in range(len(sizes))])
    links = []
    for q in queries:
        size = int(sizes[q])
        at = np.searchsorted(tokens, index_sets[q])
        at = at[np.argsort(ends[at] - starts[at], kind="stable")]
        n_short = allowed(size, percent) + 1
        short = [owner[starts[i]:ends[i]] for i in at[:n_short].tolist()]
        found, hits = np.unique(np.concatenate(short), return_counts=True)
        other = root[found] != root[q]
        other &= 100 * np.minimum(sizes[found], size) >= percent * np.maximum(sizes[found], size)
        found, hits = found[other], hits[other]
        # 100 * o >= percent * (a + b - o), solved for the overlap o.
        need = -(-percent * (sizes[found] + size) // (100 + percent))
        rest = at[n_short:].tolist()
        for left, i in zip(range(len(rest), 0, -1), rest):
            alive = hits + left >= need
            if not alive.all():
                found, hits, need = found[alive], hits[alive], need[alive]
            if not len(found):
                break
            posting = owner[starts[i]:ends[i]]
            place = np.minimum(np.searchsorted(posting, found), len(posting) - 1)
            hits = hits + (posting[place] == found)
        for x in found[hits >= need].tolist():
            if forest.union(q, x):
                links.append((q, x))
                low, high = sorted((root[q], root[x]))
                root[root == high] = low
    return links


def _block_links(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("cls")
        sets = [np.asarray(s, np.int64).view(np.uint64) for s in group["shingles"]]
        ids = group["cls"].to_numpy()
        forest = Forest(len(ids))
        # Members known to be connected start in one tree.
        first: dict[int, int] = {}
        for i, c in enumerate(group["component"].tolist()):
            forest.union(first.setdefault(c, i), i)
        queries = np.flatnonzero(group["asks"].to_numpy()).tolist()
        links = search(sets, queries, percent, forest)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["a", "b"],
                            dtype="int64")
    return run


def _candidates(sketches: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Where classes that may link with another meet (see ``_meetings``)."""
    need = F.expr(f"n_shingles * {100 - percent} div 100 + 1")
    own = (sketches.select("cls", F.explode("low").alias("token"))
           .groupBy("token").agg(F.min("cls").alias("cls"), F.max("cls").alias("top"))
           .where("cls = top").groupBy("cls").agg(F.count(F.lit(1)).alias("own")))
    active = stored(classes.join(own, "cls", "left").where(F.coalesce("own", F.lit(0)) < need)
                    .select("doc_id", "cls", need.alias("need")), "active")
    likely = sketches.where(likely_among("doc_id", active.select("doc_id").where("doc_id IS NOT NULL")))
    postings = stored(likely.select("doc_id", "cls", "low").join(active, ["doc_id", "cls"])
                      .dropDuplicates(["cls"])
                      .select("cls", "need", F.explode("low").alias("token")), "postings")
    df = postings.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    # The counted range comes first in the order that all classes share; hashes
    # are stored as signed numbers, so the upper half of their range is negative.
    counted = f"token >= 0 AND token < {int(COUNTED_SHARE * 2**64)}L"
    rarest = Window.partitionBy("cls").orderBy(
        F.expr(f"NOT ({counted})"), F.expr(f"IF({counted}, df, 0)"), F.expr("token < 0"), "token")
    lists = (postings.join(df, "token").withColumn("place", F.row_number().over(rarest))
             .where("place <= need AND df > 1").join(classes.select("cls", "n_shingles"), "cls"))
    return stored(_meetings(lists, percent), "meetings")


def _meetings(lists: DataFrame, percent: int) -> DataFrame:
    """(``cls``, ``token``, ``range``): classes that may link share a token and a range of sizes.

    If a token is the first that two sets share, the smaller one's place of it
    allows sets up to ``most``; the larger one stands in the range of its own size.
    """
    most = F.expr(f"least((n_shingles - place + 1) * {100 + percent} - n_shingles * {percent},"
                  f" n_shingles * 100) div {percent}")

    def size_range(size: Column) -> Column:
        return F.floor(F.log(F.greatest(size, F.lit(1))) / math.log(SIZE_STEP)).cast("int")

    own = size_range(F.col("n_shingles"))
    last = F.when(F.col("most") >= F.col("n_shingles"), size_range(F.col("most")))
    lists = (lists.withColumn("most", most).where(f"100 * most >= {percent} * n_shingles")
             .select("cls", "token", own.alias("own"), last.alias("last")))
    entries = lists.select("cls", "token", F.explode(F.sequence("own", F.coalesce("last", "own"))).alias("range"),
                           "own", F.isnotnull("last").alias("smaller"))
    # A range without a set of that size, or without a smaller partner, links nothing.
    shared = entries.groupBy("token", "range").agg(
        F.min("cls").alias("hub"), F.max("cls").alias("other"), F.max(F.expr("range = own")).alias("larger"),
        F.max("smaller").alias("smaller")).where("hub <> other AND larger AND smaller")
    return (entries.join(shared.select("token", "range", "hub"), ["token", "range"])
            .select("cls", "token", "range", "hub"))


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose ``width``-word shingle sets reach ``percent`` Jaccard similarity.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable by links.  A NULL, empty or blank text has no
    shingles and links with nothing; rows with equal sets always link, also
    when they repeat an id.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(
        _sketches(width, percent),
        "doc_id bigint, n_shingles bigint, cls bigint, low array<bigint>"), "sketches")
    classes = stored(sketches.where("cls IS NOT NULL").groupBy("cls").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")), "classes")
    meetings = _candidates(sketches.where("cls IS NOT NULL"), classes, percent)
    families = components(meetings.select(F.col("cls").alias("a"), F.col("hub").alias("b")).distinct())
    # A component is named by its smallest node, which has no row of its own.
    families = families.union(families.select("component", "component").distinct())
    members = families.select(F.col("node").alias("cls"), F.col("component").alias("family")).join(
        classes, "cls")
    blocks = members.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # Few texts have a member's id; the others need not be shuffled.
    texts = docs.where(likely_among("doc_id", members.select("doc_id")))
    members = stored(members.join(blocks, "family").join(texts, "doc_id")
                     .select("cls", "family", "blocks", "text")
                     .mapInArrow(_whole_sets(width),
                                 "cls bigint, family bigint, blocks int, shingles array<bigint>")
                     .withColumn("block", F.pmod(F.xxhash64("cls"), "blocks").cast("int")), "members")
    search_blocks = _block_links(percent)
    large = members.where("blocks > 1")
    pivots = (large.withColumn("place", F.row_number().over(
        Window.partitionBy("family").orderBy(F.xxhash64("cls"), "cls")))
        .where(F.col("place") <= PIVOTS).drop("place")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    shape = ["cls", "family", "block", "shingles"]
    links = stored(members.select(*shape).union(pivots.select(*shape))
                   .withColumn("component", F.col("cls")).withColumn("asks", F.lit(True))
                   .groupBy("family", "block").applyInPandas(search_blocks, "a bigint, b bigint"), "links")
    found = components(links)
    if not large.isEmpty():
        links = links.union(_stragglers(large, found, meetings, search_blocks))
        found = components(links)
    labels = (classes.join(found, classes.cls == found.node, "left")
              .select("cls", "doc_id", F.coalesce("component", "cls").alias("component")))
    smallest = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = labels.join(smallest, "component").select("cls", "component_id")
    return (sketches.select("doc_id", "n_shingles", "cls").join(labels, "cls", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _stragglers(large: DataFrame, found: DataFrame, meetings: DataFrame, search_blocks) -> DataFrame:
    """Links of classes outside their family's main component, from the blocks where they may have one."""
    known = (large.join(found, large.cls == found.node, "left")
             .withColumn("component", F.coalesce("component", "cls")).drop("node"))
    sizes = known.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    known = stored(known.join(main, "family"), "known")
    place = ["token", "range"]
    held = known.select("cls", "block").join(meetings.select("cls", *place), "cls").select(*place, "block").distinct()
    visits = (known.where("component <> main").select("cls").join(meetings.select("cls", *place), "cls")
              .join(held, place).select("cls", "block").distinct())
    asking = stored(known.where("component <> main").drop("block").join(visits, "cls"), "asking")
    # Many askers of a block are cut into parts of bounded size, each with the whole block.
    parts = asking.groupBy("family", "block").agg(
        F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("parts"))
    shape = ["cls", "family", "block", "part", "shingles", "component", "asks"]
    asking = (asking.join(parts, ["family", "block"]).withColumn("part", F.pmod(F.xxhash64("cls"), "parts").cast("int"))
              .withColumn("asks", F.lit(True)))
    asked = (known.join(parts, ["family", "block"]).withColumn("asks", F.lit(False))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    group = ["family", "block", "part"]
    return stored(asking.select(*shape).groupBy(*group).cogroup(asked.select(*shape).groupBy(*group)).applyInPandas(
        lambda a, b: search_blocks(pd.concat([a, b])), "a bigint, b bigint"), "links")


def without_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each component, that of the smallest ``doc_id``.

    Texts without words and rows without an id stay.  Rows that repeat an id
    and a text count once; an id stays if any of its texts leads a component.
    """
    found = jaccard_components(docs, width, percent).where("doc_id IS NOT NULL")
    ids = stored(found.groupBy("doc_id").agg(F.max(F.expr("doc_id = component_id")).alias("leads"),
                                             F.count(F.lit(1)).alias("n")), "ids")
    copies = ids.where("NOT leads").select("doc_id")
    # Only rows that may be copies are shuffled to find out.
    likely = likely_among("doc_id", copies)
    kept = docs.where(~likely).union(docs.where(likely).join(copies, "doc_id", "left_anti").select(docs.columns))
    if ids.where("n > 1").isEmpty():
        return kept
    named = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"])
    return named.union(kept.where("doc_id IS NULL"))


def document_components(spark, root: str) -> DataFrame:
    """Near-copy components of all documents: 4-word shingles, Jaccard of 0.85 or more."""
    return jaccard_components(read(spark, root, "documents"), width=4, percent=85)
