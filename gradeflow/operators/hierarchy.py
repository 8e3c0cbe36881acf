"""Walks over a parent-pointer hierarchy (``id``, ``parent``).

``depths_by_jumping`` finds depths and roots in about log2(depth) rounds of
pointer jumping; ``descend`` walks one level at a time and also builds each
node's chain of ancestors.

``descend`` starts from seed nodes and repeatedly joins the child edges to the
current frontier.  Each level is checkpointed, so lineage stays one level deep
however tall the tree is.  A node is reached at most
once: every node has a single parent, so the levels below a set of seeds form
a forest.  Work is proportional to the nodes reached, plus one scan of the
edges per level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.session import checkpoint_dir


class DepthLimitExceeded(RuntimeError):
    """The hierarchy is deeper than the allowed maximum; no partial answer is returned."""


def descend(nodes: DataFrame, seeds: DataFrame, node: str = "id", parent: str = "parent",
            max_depth: int | None = None, with_chain: bool = False) -> DataFrame:
    """All nodes reachable downwards from ``seeds`` (a frame with column ``node``).

    Returns ``node``, ``depth`` (0 for seeds), ``root_id`` (the seed above it)
    and, with ``with_chain``, ``chain``: ancestor ids from the parent up to the
    seed.  Raises ``DepthLimitExceeded`` if a level beyond ``max_depth`` exists.
    """
    checkpoint_dir(nodes.sparkSession)
    edges = nodes.select(F.col(node).alias("_child"), F.col(parent).alias("_parent")) \
                 .where(F.col("_parent").isNotNull())
    level = seeds.select(F.col(node).alias("_node")).distinct().select(
        "_node", F.lit(0).alias("depth"), F.col("_node").alias("root_id"),
        *([F.array().cast("array<bigint>").alias("chain")] if with_chain else []))
    level = level.checkpoint(eager=True)
    levels = [level]
    depth = 0
    size = level.count()
    while size > 0:
        frontier = level.select(F.col("_node").alias("_parent"), "root_id",
                                *(["chain"] if with_chain else []))
        depth += 1
        # A level may hold most nodes; broadcasting it would bring all of them to the driver.
        nxt = edges.join(frontier.hint("merge"), "_parent", "inner")
        cols = [F.col("_child").alias("_node"), F.lit(depth).alias("depth"), "root_id"]
        if with_chain:
            cols.append(F.concat(F.array(F.col("_parent")), F.col("chain")).alias("chain"))
        level = nxt.select(*cols).checkpoint(eager=True)
        size = level.count()
        if size and max_depth is not None and depth > max_depth:
            raise DepthLimitExceeded(f"hierarchy deeper than {max_depth} levels")
        if size:
            levels.append(level)
    reached = reduce(DataFrame.unionByName, levels)
    return reached.withColumnRenamed("_node", node)


def depths_by_jumping(nodes: DataFrame, node: str = "id", parent: str = "parent",
                      max_depth: int | None = None) -> DataFrame:
    """Depth and root of every node reachable from a root, by pointer jumping.

    Each pending node keeps an ancestor pointer and its distance.  A round
    resolves the nodes whose ancestor is resolved and moves every other
    pointer to the ancestor's ancestor, doubling the distance, so a tree of
    depth D needs about log2(D) + 2 rounds.  In a round the shallowest pending
    reachable node always resolves, so a round that resolves nothing leaves
    only nodes on or below a loop or a missing manager, which get no row.
    Pointers into a missing id drop out as soon as they reach it.
    """
    checkpoint_dir(nodes.sparkSession)
    ids = nodes.select(F.col(node).alias("_id"), F.col(parent).alias("_anc"))
    resolved = ids.where(F.col("_anc").isNull()).select(
        "_id", F.col("_id").alias("root_id"), F.lit(0).cast("bigint").alias("depth"))
    resolved = resolved.checkpoint(eager=True)
    pending = ids.where(F.col("_anc").isNotNull()).select(
        "_id", "_anc", F.lit(1).cast("bigint").alias("_dist")).checkpoint(eager=True)
    parts = [resolved]
    while True:
        known = resolved.select(F.col("_id").alias("_anc"), F.col("root_id"),
                                F.col("depth").alias("_d"))
        step = pending.join(known, "_anc", "left")
        newly = step.where(F.col("root_id").isNotNull()).select(
            "_id", "root_id", (F.col("_dist") + F.col("_d")).alias("depth")).checkpoint(eager=True)
        if newly.count() == 0:
            break
        if max_depth is not None and newly.where(F.col("depth") > max_depth).limit(1).count():
            raise DepthLimitExceeded(f"hierarchy deeper than {max_depth} levels")
        parts.append(newly)
        waiting = step.where(F.col("root_id").isNull()).select("_id", "_anc", "_dist")
        hop = pending.select(F.col("_id").alias("_anc"), F.col("_anc").alias("_next"),
                             F.col("_dist").alias("_hop"))
        jumped = waiting.join(hop, "_anc", "inner").select(
            "_id", F.col("_next").alias("_anc"), (F.col("_dist") + F.col("_hop")).alias("_dist"))
        resolved = reduce(DataFrame.unionByName, [resolved, newly]).checkpoint(eager=True)
        pending = jumped.checkpoint(eager=True)
    reached = reduce(DataFrame.unionByName, parts)
    return reached.select(F.col("_id").alias(node), F.col("depth").cast("int").alias("depth"),
                          "root_id")


def roots_of(nodes: DataFrame, node: str = "id", parent: str = "parent") -> DataFrame:
    """Nodes with a NULL parent."""
    return nodes.where(F.col(parent).isNull()).select(node)


def depths(nodes: DataFrame, node: str = "id", parent: str = "parent",
           max_depth: int | None = None, with_chain: bool = False) -> DataFrame:
    """Distance of every node reachable from a root (depth 0); unreachable nodes are absent."""
    return descend(nodes, roots_of(nodes, node, parent), node, parent, max_depth, with_chain)


def orphans(nodes: DataFrame, reached: DataFrame, node: str = "id", parent: str = "parent",
            max_depth: int | None = None) -> DataFrame:
    """Nodes reached from no root, with reason 'missing_manager' or 'cycle'.

    A chain that ends at an id naming no node is a missing manager: such
    nodes are the seeds, and every node below them shares the reason.  Every
    other unreached node either sits on a loop or leads into one.
    """
    ids = nodes.select(F.col(node).alias("_pid"))
    unreached = nodes.join(reached.select(node), node, "left_anti")
    dangling = (unreached.where(F.col(parent).isNotNull())
                .join(ids, F.col(parent) == F.col("_pid"), "left_anti")
                .select(node))
    below_missing = descend(unreached, dangling, node, parent, max_depth).select(node)
    return unreached.select(node).join(
        below_missing.withColumn("_missing", F.lit(True)), node, "left").select(
        node, F.when(F.col("_missing"), F.lit("missing_manager")).otherwise(F.lit("cycle"))
        .alias("reason"))


def subtree_totals(nodes: DataFrame, reached: DataFrame, node: str, parent: str, value: str) -> DataFrame:
    """Per reached node: count of nodes below it and the sum of ``value`` over its subtree.

    Each node holds the total of the levels just below it and a pointer to the
    ancestor above those levels.  A round adds every total to that ancestor's
    and moves the pointer to the ancestor's own, which doubles the levels
    covered, so a tree of depth D needs about log2(D) + 1 rounds and no round
    makes more rows than there are nodes.
    """
    checkpoint_dir(nodes.sparkSession)
    inside = nodes.join(reached.select(node), node, "left_semi")
    totals = inside.select(F.col(node).alias("_id"), F.lit(1).cast("bigint").alias("_n"),
                           F.col(value).cast("decimal(38,8)").alias("_sum")).checkpoint(eager=True)
    pointers = (inside.where(F.col(parent).isNotNull())
                .select(F.col(node).alias("_id"), F.col(parent).alias("_anc")).checkpoint(eager=True))
    while not pointers.isEmpty():
        gains = (pointers.join(totals, "_id").groupBy(F.col("_anc").alias("_id"))
                 .agg(F.sum("_n").alias("_more"), F.sum("_sum").alias("_added")))
        totals = totals.join(gains, "_id", "left").select(
            "_id", (F.col("_n") + F.coalesce("_more", F.lit(0))).alias("_n"),
            (F.col("_sum") + F.coalesce("_added", F.lit(0))).cast("decimal(38,8)").alias("_sum")
        ).checkpoint(eager=True)
        above = pointers.select(F.col("_id").alias("_anc"), F.col("_anc").alias("_next"))
        pointers = pointers.join(above, "_anc").select("_id", F.col("_next").alias("_anc")).checkpoint(eager=True)
    return totals.select(F.col("_id").alias(node), (F.col("_n") - 1).alias("reports"),
                         F.col("_sum").cast("double").alias("subtree_salary"))
