"""Whitened vectors equal a direct computation over small made-up tables."""

import math
import os
import random

import numpy as np
import pytest

from gradeflow.llm.whitening import whiten, whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, whitened int"


def _plain(vectors, most, copies_count=True):
    x = [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors]
    fit = x if copies_count else [list(v) for v in {tuple(v) for v in x}]
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[(n * c - s) / n for c, s in zip(v, sums)] for v in fit])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    white = np.array([[(n * c - s) / n for c, s in zip(v, sums)] for v in x]) @ axes[:, :most] / np.sqrt(values[:most])
    return n, [sum((n * c - s) ** 2 for c, s in zip(v, sums)) for v in x], white, values[:most] / values.sum()


def _same(found, ids, plain):
    n, deviations, white, explained = plain
    found = {r.vec_id: r for r in found}
    assert sorted(found) == sorted(ids)
    got = np.array([found[i].whitened for i in ids])
    signs = np.sign((got * white).sum(0))
    assert np.abs(got * signs - white).max() < 1e-6
    for i, deviation in zip(ids, deviations):
        assert (found[i].n, int(found[i].deviation)) == (n, deviation)
        assert np.allclose(found[i].explained, explained, rtol=1e-9)
        assert found[i].identity_error < 1e-8


@pytest.mark.parametrize("copies_count", [True, False])
@pytest.mark.parametrize("scale", [1.0, 30_000.0])
def test_equals_direct_computation(spark, copies_count, scale):
    rng = random.Random(3)
    vectors = [[rng.gauss(0, scale * (i + 1) / 6) for i in range(6)] for _ in range(80)]
    vectors += [vectors[0]] * 40
    odd = [(900, None, 1), (901, [None] * 6, 1), (902, [math.nan] * 6, 1), (903, [math.inf] * 6, 1)]
    df = spark.createDataFrame([*((i, v, 1) for i, v in enumerate(vectors)), *odd], SCHEMA)
    _same(whiten(df, 4, copies_count=copies_count).collect(), range(len(vectors)), _plain(vectors, 4, copies_count))


def test_little_to_whiten(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [], 0), (2, None, 0)], SCHEMA)).count() == 0
    same = [(1, [0.5, 1.0], 0), (1, [0.5, 1.0], 0), (None, [0.5, 1.0], 0)]
    rows = whiten(spark.createDataFrame(same, SCHEMA)).collect()
    assert [(r.n, int(r.deviation), r.whitened, r.explained) for r in rows] == [(3, 0, [0.0, 0.0], [0.0, 0.0])] * 3
    short = whiten(spark.createDataFrame([(1, [1.0], 0), (2, [1.0, 0.0], 0), (3, [0.0, 1.0], 0)], SCHEMA)).collect()
    assert {r.vec_id: r.whitened[0] for r in short}[1] == {r.vec_id: r.whitened[0] for r in short}[2] != 0


def test_all_embeddings(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{root}/embeddings.parquet").collect() if r.embedding}
    _, deviations, white, explained = _plain(list(vectors.values()), 32)
    rows = whitened_embeddings(spark, root).collect()
    assert len(rows) == 32 * len(vectors)
    assert {(r.vec_id, r.deviation) for r in rows} == set(zip(vectors, deviations))
    place = {v: i for i, v in enumerate(vectors)}
    for r in rows:
        assert math.isclose(abs(r.whitened), abs(white[place[r.vec_id], r.component - 1]), abs_tol=1e-6)
        assert math.isclose(r.explained, explained[r.component - 1], rel_tol=1e-9) and r.identity_error < 1e-8
