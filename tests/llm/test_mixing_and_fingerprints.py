"""Targets equal step-by-step resharing; sketches follow their texts and the order of documents."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from gradeflow.llm.fingerprints import document_fingerprints
from gradeflow.llm.mixing import document_mix, mixing_plan, with_copies
from gradeflow.llm.tables import read


def _reshare(sizes):
    """Share by weight, stop full sources, share the excess again until none is over."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    target, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [n for n in names if n not in target]
        level = left / sum(weight[n] for n in open_) if open_ else 0
        full = [n for n in open_ if level * weight[n] > 2 * sizes[n]]
        if not full:
            return target | {n: level * weight[n] for n in open_}
        for n in full:
            target[n] = 2 * sizes[n]
            left -= target[n]


def test_documents_are_drawn_by_their_own_chances(spark):
    """Drawn shares over many seeds meet the chances, which long documents have more of."""
    rows = [(i, "a", 3 if i % 2 else 255, "extra") for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    taken = {3: 0, 255: 0}
    for seed in range(4):
        plan = mixing_plan(df, share=1.3, seed=seed)
        chosen = with_copies(df, plan, F.col("size"), seed)
        for r in chosen.where("copies = 2").groupBy("size").count().collect():
            taken[r["size"]] += r["count"] / 800
        mix = plan.first()
    # Weights are log2(3 + 1) = 2 and log2(255 + 1) = 8, and expected words meet the target.
    assert mix.scale * (3 * 2 + 255 * 8) * 200 == pytest.approx(0.3 * 258 * 200, rel=1e-6)
    assert taken[3] == pytest.approx(2 * mix.scale, abs=0.04)
    assert taken[255] == pytest.approx(8 * mix.scale, abs=0.02)


def test_mix_of_odd_tables(spark):
    shape = "doc_id long, source string, size long"
    assert mixing_plan(spark.createDataFrame([], shape)).count() == 0
    df = spark.createDataFrame([(1, "a", 0), (None, None, 5), (2, "b", 1), (2, "b", 1), (3, "b", 9000)], shape)
    rows = with_copies(df, mixing_plan(df), F.col("size")).collect()
    assert len(rows) == 5 and all(0 <= r.copies <= 2 for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mix(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    source = {r.doc_id: r.source for r in read(spark, root, "documents").collect()}
    rows = document_mix(spark, root).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, document_mix(spark, root).collect()))
    sizes, taken, largest = {}, {}, {}
    for r in rows:
        s = source[r.doc_id]
        sizes[s] = sizes.get(s, 0) + r.size
        taken[s] = taken.get(s, 0) + r.taken
        largest[s] = max(largest.get(s, 0), r.size)
        assert r.taken <= 2 * r.size
    want = _reshare(sizes)
    for r in rows:
        assert r.target == pytest.approx(want[source[r.doc_id]]) and r.source_size == sizes[source[r.doc_id]]
    assert all(abs(taken[s] - want[s]) <= largest[s] / 2 + 1e-6 for s in sizes)


def test_mix_of_nothing(spark):
    schema = "doc_id bigint, source string, size bigint"
    assert mixing_plan(spark.createDataFrame([], schema)).count() == 0
    assert mixing_plan(spark.createDataFrame([(1, None, 0)], schema)).count() == 1


def test_fingerprints(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    texts = {r.doc_id: r.text or "" for r in read(spark, root, "documents").collect()}
    ids = sorted(texts)
    rows = {r.doc_id: r for r in document_fingerprints(spark, root).collect()}
    by_text = {}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + texts[after][:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(texts[i])
        assert by_text.setdefault(texts[i], rows[i].fingerprint) == rows[i].fingerprint
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert len(rows) == len(ids)
