"""Near-duplicate embeddings by p-stable hashing and exact cosines.

Vectors of unit length are projected on random Gaussian directions, shifted and
cut into steps (Datar et al., 2004).  ``PROJECTIONS`` step numbers make one
bucket code, and there are ``TABLES`` independent codes.  Two vectors with a
cosine of 0.93 share a bucket of at least one table with probability 0.98, and
closer ones more often.  All pairs in a bucket are compared exactly; a bucket of
any size is compared, block against block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.components import Forest, components
from gradeflow.llm.stages import schema_with, stored
from gradeflow.llm.tables import read

TABLES = 56
PROJECTIONS = 12
STEP = 1.5
BLOCK = 2_000  # Vectors of a bucket compared in one task at a time, with as many others.
SHORT = 32  # Buckets up to this size are compared together, larger ones each by itself.
BUCKET = ["label", "size", "table", "code", "low", "high"]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # Scaling first keeps very small or large components from under- or overflowing.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """One 32-bit code per vector and table."""
    rng = np.random.default_rng(vectors.shape[1])
    count = TABLES * PROJECTIONS
    directions = rng.normal(size=(vectors.shape[1], count))
    shift = rng.uniform(0, STEP, count)
    factors = rng.integers(1, 2**62, count).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    steps = np.floor((_unit(vectors) @ directions + shift) / STEP).astype(np.int64).view(np.uint64)
    mixed = (steps * factors).reshape(len(vectors), TABLES, PROJECTIONS).sum(2, dtype=np.uint64)
    return (mixed >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [None] * len(batch)
        vectors = batch["embedding"].to_pylist()
        for width in set(map(len, vectors)):
            rows = [i for i, v in enumerate(vectors) if len(v) == width]
            for i, code in zip(rows, bucket_codes(np.array([vectors[i] for i in rows]))):
                codes[i] = code
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int32()))],
                                         [*batch.schema.names, "codes"])


def _close(x: np.ndarray, run: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of a cosine of ``least`` or more, both in one run of equal numbers in ``run``."""
    starts = np.flatnonzero(np.diff(run, prepend=run[0] - 1))
    sizes = np.diff(starts, append=len(run))
    short = np.repeat(sizes <= SHORT, sizes)
    # Short runs are compared all at once: each row with the next, the next but one, and so on.
    for step in range(1, min(SHORT, len(run))):
        rows = np.flatnonzero(short[:-step] & (run[:-step] == run[step:]))
        for part in range(0, len(rows), 10_000):
            a = rows[part:part + 10_000]
            a = a[np.einsum("ij,ij->i", x[a], x[a + step]) >= least]
            yield a, a + step
    for first, size in zip(starts[sizes > SHORT], sizes[sizes > SHORT]):
        members = x[first:first + size]
        for start in range(0, size, 256):
            rows, others = np.nonzero(members[start:start + 256] @ members.T >= least)
            keep = rows + start < others
            yield rows[keep] + start + first, others[keep] + first


def _links(group: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of each vector within its buckets; ``group`` holds whole buckets, one after the other."""
    x, codes = _unit(np.stack(group["embedding"])), np.stack(group["codes"])
    ids, copies, block, table = (group[c].to_numpy() for c in ("cls", "copies", "block", "table"))
    inside = (group["low"] == group["high"]).to_numpy()
    forest, links = Forest(len(x)), np.zeros(len(x), np.int64)
    for rows, others in _close(x, group["run"].to_numpy(), least):
        keep = inside[rows] | (block[rows] != block[others])
        rows, others = rows[keep], others[keep]
        # A pair counts in the first table in which it meets.
        for part in range(0, len(rows), 100_000):
            a, b = rows[part:part + 100_000], others[part:part + 100_000]
            new = (codes[a] == codes[b]).argmax(1) == table[a]
            a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            for i, j in zip(a.tolist(), b.tolist()):
                forest.union(i, j)
    linked = np.flatnonzero(links)
    root = ids[[forest.find(i) for i in linked.tolist()]]
    return pd.DataFrame({"a": ids[linked], "b": root, "links": links[linked]})


def _compare(least: float):
    """Compare the vectors of each bucket; rows come sorted by bucket, and many small buckets are taken at once."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = []
        for batch in batches:
            if not len(batch):
                continue
            # The last bucket of a batch may go on in the next one.
            keys = batch[BUCKET]
            changes = np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy()[1:]) + 1
            if waiting and not keys.iloc[0].equals(waiting[-1][BUCKET].iloc[-1]):
                yield from whole(waiting)
                waiting = []
            if len(changes):
                yield from whole([*waiting, batch.iloc[:changes[-1]]])
                waiting, batch = [], batch.iloc[changes[-1]:]
            waiting.append(batch)
        if waiting:
            yield from whole(waiting)

    def whole(parts: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(parts, ignore_index=True)
        rows["run"] = (rows[BUCKET] != rows[BUCKET].shift()).any(axis=1).cumsum()
        for _, group in rows.groupby("size"):
            yield _links(group, least)
    return run


def near_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row
    per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept``.
    Vectors that are NULL, empty, zero or hold NULL or non-finite components
    link with nothing, and neither do those with a NULL label or id.  Vectors
    of different lengths never link.
    """
    usable = F.expr("""vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))
        AND exists(embedding, x -> x <> 0)""")
    keys = [F.xxhash64(F.lit(seed), "label", "embedding") for seed in (1, 2)]
    vectors = vectors.select("vec_id", "embedding", "label", F.coalesce(usable, F.lit(False)).alias("usable"),
                             keys[0].alias("k1"), keys[1].alias("k2"))
    # Equal vectors are one class, however many there are.
    classes = vectors.where("usable").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("cls"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    classes = stored(classes, "classes")
    coded = classes.drop("k1", "k2").mapInArrow(_add_codes, schema_with(classes.drop("k1", "k2"), "codes array<int>"))
    coded = stored(coded, "coded")
    bucket = ["label", "size", "table", "code"]
    places = coded.select("cls", "label", F.size("embedding").alias("size"), F.posexplode("codes").alias("table", "code"))
    shared = places.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = (places.join(shared, bucket).withColumn("blocks", blocks)
               .withColumn("block", F.pmod(F.xxhash64("cls"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
               .select("cls", *bucket, "block", "low", "high")
               .join(coded.select("cls", "copies", "embedding", "codes"), "cls"))
    links = stored(members.repartition(*BUCKET).sortWithinPartitions(*BUCKET).mapInPandas(
        _compare(least), "a bigint, b bigint, links bigint"), "links")
    found = components(links)
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    result = (classes.select("k1", "k2", "cls", "copies").join(counts, F.col("cls") == F.col("a"), "left")
              .join(found, F.col("cls") == F.col("node"), "left")
              .select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "cls").alias("component_id"), F.lit(True).alias("usable")))
    return (vectors.drop("embedding").join(result, ["k1", "k2", "usable"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_components(spark, root: str) -> DataFrame:
    """Near-duplicate components of all embeddings with a cosine of 0.93 or more within a label."""
    return near_duplicates(read(spark, root, "embeddings"), 0.93)
