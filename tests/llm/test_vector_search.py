"""Search results equal a comparison with every vector of small made-up tables."""

import math
import os
import random

import numpy as np
import pytest

from gradeflow.llm import vector_search
from gradeflow.llm.vector_search import embedding_neighbours, top_products

SCHEMA = "vec_id bigint, embedding array<float>, score int"


def _plain(rows, every, k, steps=256):
    x = {i: [math.floor(steps * float(np.float32(c))) for c in v] for i, v in rows
         if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    out = []
    for q in x:
        if q % every == 0:
            found = sorted((-sum(a * b for a, b in zip(x[q], x[i])), i) for i in x if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("run, ring", [(65_536, 1_024), (20, 4)])
@pytest.mark.parametrize("scale", [1.0, 40_000.0])
def test_equals_all_products(spark, monkeypatch, run, ring, scale):
    monkeypatch.setattr(vector_search, "RUN", run)
    monkeypatch.setattr(vector_search, "RING", ring)
    monkeypatch.setattr(vector_search, "PIVOTS", 4)
    monkeypatch.setattr(vector_search, "TOGETHER", 7)
    rng = random.Random(2)
    vectors = [None, [math.nan] * 8, [None] * 8, [math.inf] * 8, [0.0] * 8, [], [0.5]]
    for _ in range(20):
        base = [rng.gauss(0, scale) for _ in range(8)]
        vectors += [[c + rng.gauss(0, scale / 50) for c in base] for _ in range(rng.randint(1, 8))]
    vectors += [vectors[-1]] * 60
    rows = [(3 * i, v) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(*r, 1) for r in [*rows, rows[9], (None, [1.0] * 8)]], SCHEMA)
    assert sorted(map(tuple, top_products(df, "vec_id % 2 = 0", 3).collect())) == _plain(rows, 2, 3)


def test_few_vectors(spark):
    assert top_products(spark.createDataFrame([], SCHEMA), "true").count() == 0
    df = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [0.5, 0.5], 0)], SCHEMA)
    assert sorted(map(tuple, top_products(df, "true").collect())) == [(1, 1, 2, 32_768), (2, 1, 1, 32_768)]
    assert top_products(df, "vec_id = 7").count() == 0


def test_all_embeddings(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, embedding_neighbours(spark, root).collect())) == _plain(rows, 50, 5)
