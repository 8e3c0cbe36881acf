"""Links and components equal a comparison of all pairs of small made-up vectors."""

import math
import os
import random

import numpy as np
import pandas as pd
import pytest

from gradeflow.llm import embeddings
from gradeflow.llm.embeddings import embedding_components, near_duplicates


def _brute(rows, least):
    usable = [v is not None and len(v) and label is not None and all(x is not None and math.isfinite(x) for x in v)
              and any(v) for _, v, label in rows]
    links = {i: set() for i in range(len(rows))}
    for i, (_, v, label) in enumerate(rows):
        for j, (_, w, other) in enumerate(rows[:i]):
            if usable[i] and usable[j] and label == other and len(v) == len(w):
                a, b = np.array(v, np.float32).astype(float), np.array(w, np.float32).astype(float)
                if a @ b / math.sqrt(a @ a) / math.sqrt(b @ b) >= least:
                    links[i].add(j)
                    links[j].add(i)
    out = []
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        low = min(rows[j][0] for j in seen)
        out.append((rows[i][0], len(links[i]), low, low == rows[i][0]))
    return sorted(out)


@pytest.mark.parametrize("block", [2000, 7])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = random.Random(1)
    vectors = [None, [], [0.0] * 16, [math.nan] * 16, [None] * 16, [math.inf] + [1.0] * 15, [1e-30] * 16, [2e-30] * 16]
    for _ in range(40):
        base = [rng.gauss(0, 1) for _ in range(16)]
        vectors += [[x + rng.gauss(0, 0.06) for x in base] for _ in range(rng.randint(1, 6))]
        vectors += [base] * rng.randint(1, 3)
    rows = [(5 * i + 2, v, rng.choice([0, 1, 1, 1, None])) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    assert sorted(map(tuple, near_duplicates(df, 0.93).collect())) == _brute(rows, 0.93)


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert near_duplicates(df).count() == 0


def test_all_embeddings(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select(
        "vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, embedding_components(spark, root).collect())) == _brute(rows, 0.93)


def test_buckets_cut_by_batches_keep_their_links():
    # Made-up vectors in 3,000 buckets of three, which batches of 1,000 rows cut anywhere.
    rng = np.random.default_rng(3)
    n = 9_000
    bucket = np.arange(n) // 3
    vectors = np.repeat(rng.normal(size=(n // 3, 8)), 3, axis=0) + rng.normal(size=(n, 8)) * 0.001
    rows = pd.DataFrame({"cls": np.arange(n), "copies": 1, "block": 0, "label": 0, "size": 8, "table": 0, "code": bucket,
                         "low": 0, "high": 0, "embedding": list(vectors), "codes": [np.array([b]) for b in bucket]})
    batches = (rows.iloc[i:i + 1_000] for i in range(0, n, 1_000))
    found = pd.concat(embeddings._compare(0.93)(batches)).sort_values("a")
    assert found["a"].tolist() == list(range(n))
    assert found["b"].tolist() == (bucket * 3).tolist()
    assert (found["links"] == 2).all()
