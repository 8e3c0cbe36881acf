"""Exact top-k search by inner product over an index of pivot distances.

As in iDistance (Jagadish et al., 2005), a vector's key is its nearest pivot and
the distance to it.  Vectors sorted by this key are cut into runs, and a run
into rings of similar distance.  For a query q and a ring around pivot p,

    2 <q, x> = |q|^2 + |x|^2 - |q - x|^2    and    |q - x| >= | |q - p| - |x - p| |

bound every inner product in the ring from above.  Each query first searches the
run it lies in; its k-th best score there then rules out most runs where vectors
form clusters, and it travels only to the others.  In a run, rings are visited
outwards from the query's own distance until no ring can hold a better score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.grid import lists, matrix, on_grid
from gradeflow.llm.stages import stored
from gradeflow.llm.tables import read
from gradeflow.operators.ordering import number_rows, top_per_group

PIVOTS = 32
PIVOT_SAMPLE = 2_048  # Distinct vectors from which pivots are chosen.
RUN = 65_536  # Vectors of a run, and queries that search it in one task.
RING = 1_024
TOGETHER = 256  # Queries of similar distance that visit rings together.
# Bounds are widened by this share, so that rounding never rules out a true match.
SLACK = 1e-9

LOWEST = -2**63

SCORES = "query_id bigint, vec_id bigint, score bigint"


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((x - p) ** 2).sum(1)) for p in pivots.astype(float)], 1)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of the sample that lie far from each other, the first row first."""
    chosen, nearest = [0], _distances(sample, sample[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def _keys(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], pivots.shape[1])
            away = _distances(x, pivots)
            nearest = away.argmin(1)
            norms = (x.astype(float) ** 2).sum(1)
            reach = lists(away)
            asks = batch["asks"]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["x"], asks, pa.array(nearest.astype(np.int32)),
                 pa.array(away[np.arange(len(x)), nearest]), pa.array(norms), pa.compute.if_else(asks, reach, None)],
                ["vec_id", "x", "asks", "pivot", "distance", "norm", "reach"])
    return run


def _products(queries: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products; doubles hold them wherever no sum can pass 2**53."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(x).max(initial=0)) * x.shape[1]
    if largest < 2**53:
        return (queries.astype(float) @ x.T.astype(float)).astype(np.int64)
    return queries @ x.T


def search_run(x: np.ndarray, ids: np.ndarray, distance: np.ndarray, norm: np.ndarray, queries: np.ndarray,
               query_ids: np.ndarray, reach: np.ndarray, query_norm: np.ndarray, least: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of each query's k best of a run with scores of ``least`` or more."""
    order = np.argsort(distance, kind="stable")
    rings = [order[i:i + RING] for i in range(0, len(order), RING)]
    near, far = distance[[r[0] for r in rings]], distance[[r[-1] for r in rings]]
    longest = np.array([norm[r].max() for r in rings])
    out = []
    by_reach = np.argsort(reach, kind="stable")
    for start in range(0, len(queries), TOGETHER):
        some = by_reach[start:start + TOGETHER]
        gap = np.maximum(np.maximum(reach[some, None] - far, near - reach[some, None]), 0)
        squares = query_norm[some, None] + longest
        bound = (squares * (1 + SLACK) - gap**2) / 2
        floor = least[some].astype(float)
        best = (np.empty(0, np.int64),) * 3
        # The rest of the rings, from each on, can only match what the best of them allows.
        outwards = np.argsort(gap.mean(0), kind="stable")
        ahead = np.maximum.accumulate(bound[:, outwards[::-1]], 1)[:, ::-1]
        for place, ring in enumerate(outwards):
            if not (ahead[:, place] >= floor).any():
                break
            asking = np.flatnonzero(bound[:, ring] >= floor)
            if not len(asking):
                continue
            members = rings[ring]
            scores = _products(queries[some[asking]], x[members])
            own = query_ids[some[asking], None] == ids[members]
            enough = floor[asking].copy()
            if len(members) > k:
                # A ring's own k-th best, the query itself set aside, is a floor as well.
                kth = np.partition(np.where(own, LOWEST, scores), len(members) - k, 1)[:, len(members) - k]
                enough = np.maximum(enough, kth)
            q, m = np.nonzero((scores >= enough[:, None]) & ~own)
            found = (asking[q], scores[q, m], ids[members[m]])
            q, score, vec = (np.concatenate(c) for c in zip(best, found))
            sort = np.lexsort((vec, -score, q))
            q, score, vec = q[sort], score[sort], vec[sort]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            best = tuple(c[rank < k] for c in (q, score, vec))
            full = rank == k - 1
            floor[q[full]] = np.maximum(floor[q[full]], score[full])
        out.append((query_ids[some[best[0]]], best[2], best[1]))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.empty(0, np.int64),) * 3


def _search(width: int, k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        ids, distance, norm = (rows[c].to_numpy() for c in ("vec_id", "distance", "norm"))
        query_ids, reach, query_norm, least = (
            queries[c].to_numpy() for c in ("query_id", "reach", "query_norm", "least"))
        found = search_run(matrix(rows["x"], width), ids, distance, norm, matrix(queries["query"], width), query_ids,
                           reach, query_norm, least, k)
        return pa.table([pa.array(c) for c in found], ["query_id", "vec_id", "score"])
    return run


def _home(width: int, k: int):
    search = _search(width, k)

    def run(rows: pa.Table) -> pa.Table:
        queries = rows.filter(rows["asks"])
        least = pa.array(np.full(len(queries), LOWEST))
        return search(rows, pa.table([queries["vec_id"], queries["x"], queries["distance"], queries["norm"], least],
                                     ["query_id", "query", "reach", "query_norm", "least"]))
    return run


def top_products(vectors: DataFrame, asks: str, k: int = 5, steps: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each vector that meets ``asks``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``asks`` is a SQL condition on
    ``vec_id``.  Components c become floor(steps * c), so scores are whole numbers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and a query never finds its own id.  Rows without an id, and
    vectors that are NULL or hold NULL or non-finite components, take no part.
    Of rows that repeat an id, the smallest vector counts.  Shorter vectors count
    as ending in zeros.
    """
    spark = vectors.sparkSession
    rows = stored(on_grid(vectors.where("vec_id IS NOT NULL"), steps).groupBy("vec_id").agg(F.min("x").alias("x"))
                  .withColumn("asks", F.coalesce(F.expr(asks), F.lit(False))), "vectors")
    width = rows.agg(F.max(F.size("x"))).first()[0]
    if width is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    width = max(width, 1)
    sample = (rows.select(F.xxhash64("x").alias("h"), "x").orderBy("h", "x").limit(PIVOT_SAMPLE)
              .dropDuplicates(["x"]).orderBy("h", "x").toArrow())
    pivots = choose_pivots(matrix(sample["x"], width), PIVOTS)
    keyed = stored(rows.mapInArrow(_keys(pivots), "vec_id bigint, x array<bigint>, asks boolean, pivot int, "
                                                  "distance double, norm double, reach array<double>"), "keyed")
    keyed = stored(number_rows(keyed, ["distance", "vec_id"], by=["pivot"], name="place")
                   .withColumn("run", F.expr(f"(place - 1) div {RUN}")).drop("place"), "runs")
    home = stored(keyed.select("pivot", "run", "vec_id", "x", "asks", "distance", "norm")
                  .groupBy("pivot", "run").applyInArrow(_home(width, k), SCORES), "home")
    floors = home.groupBy("query_id").agg(F.min("score").alias("low"), F.count(F.lit(1)).alias("n"))
    least = F.when(F.col("n") == k, F.col("low")).otherwise(F.lit(LOWEST))
    queries = (keyed.where("asks")
               .selectExpr("vec_id AS query_id", "x AS query", "norm AS query_norm", "pivot AS own_pivot",
                           "run AS own_run", "reach")
               .join(floors.select("query_id", least.alias("least")), "query_id", "left")
               .fillna({"least": LOWEST}))
    runs = keyed.groupBy("pivot", "run").agg(F.min("distance").alias("near"), F.max("distance").alias("far"),
                                             F.max("norm").alias("longest"))
    gap = F.greatest(F.expr("reach - far"), F.expr("near - reach"), F.lit(0.0))
    bound = ((F.col("query_norm") + F.col("longest")) * (1 + SLACK) - gap * gap) / 2
    visits = (queries.select("query_id", "query_norm", "least", "own_pivot", "own_run",
                             F.posexplode("reach").alias("pivot", "reach"))
              .join(runs, "pivot").where((bound >= F.col("least")) & F.expr("pivot <> own_pivot OR run <> own_run"))
              .select("query_id", "pivot", "run", "reach"))
    visits = stored(visits, "visits")
    slices = visits.groupBy("pivot", "run").agg(F.ceil(F.count(F.lit(1)) / RUN).cast("int").alias("slices"))
    asking = (visits.join(slices, ["pivot", "run"]).withColumn("slice", F.expr("pmod(xxhash64(query_id), slices)"))
              .join(queries.select("query_id", "query", "query_norm", "least"), "query_id")
              .select("pivot", "run", "slice", "query_id", "query", "reach", "query_norm", "least"))
    asked = (keyed.select("pivot", "run", "vec_id", "x", "distance", "norm").join(slices, ["pivot", "run"])
             .withColumn("slice", F.explode(F.expr("sequence(0L, slices - 1L)"))).drop("slices"))
    part = ["pivot", "run", "slice"]
    away = asked.groupBy(*part).cogroup(asking.groupBy(*part)).applyInArrow(_search(width, k), SCORES)
    best = top_per_group(home.union(away), ["query_id"], [F.desc("score"), F.asc("vec_id")], k)
    return best.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, root: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding, against all others."""
    return top_products(read(spark, root, "embeddings"), "vec_id % 50 = 0")
