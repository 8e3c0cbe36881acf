"""Row alignment equals a plain edit table, and single rows follow the grader's cell rule."""

import os
import random

import numpy as np
import pytest

from gradeflow.operators import alignment
from gradeflow.operators.alignment import diff_rows, longest_alignment
from gradeflow.operators.compare import compare_results, named_cells, row_counts, with_cell_keys
from gradeflow.plans import grading
from tests.test_compare import CASES, CELLS, one


def _most_pairs(fits):
    n, m = fits.shape
    best = np.zeros((n + 1, m + 1), int)
    for i in range(n):
        for j in range(m):
            best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], best[i, j] + fits[i, j])
    return best[n, m]


def test_longest_alignment():
    rng = random.Random(9)
    for _ in range(300):
        n, m = rng.randint(0, 12), rng.randint(0, 12)
        fits = np.array([[rng.random() < 0.3 for _ in range(m)] for _ in range(n)]).reshape(n, m)
        pairs = sorted(longest_alignment(n, m, lambda i, a, b: fits[i, a:b]))
        assert len(pairs) == _most_pairs(fits) and all(fits[p] for p in pairs)
        assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


def _diff(spark, actual, expected):
    cells = spark.createDataFrame(actual, CELLS).withColumnRenamed("id", "attempt_id")
    golden = spark.createDataFrame(expected, CELLS).withColumnRenamed("id", "task_id")
    executed = spark.createDataFrame([(i, i) for i in {r[0] for r in actual + expected}], "attempt_id long, task_id long")
    counts = row_counts(executed, cells, golden)
    got = diff_rows(counts, compare_results(counts, cells, golden)[1], cells, golden).collect()
    return {r.attempt_id: (r.n_common, r.n_missing, r.n_extra, r.missing, r.extra) for r in got}


def test_cell_rule_and_shifted_rows(spark):
    actual, expected = [], []
    for i, (a, e, _) in enumerate(CASES):
        # A second expected row keeps every pair from being settled by position alone.
        actual.append((i, *a[1:]))
        expected += [(i, *e[1:]), (i, *one("text", t="never returned", pos=2)[1:])]
    shifted = [one("int", i=k, pos=k, rid=50) for k in range(1, 9)]
    actual += [one("int", i=77, pos=1, rid=50)] + [(*r[:1], r[1] + 1, *r[2:]) for r in shifted if r[1] != 5]
    expected += shifted
    # Another column name, and a row with one column more.
    actual += [one("int", i=1, name="w", rid=51), one("int", i=1, rid=52), one("int", i=1, name="w", idx=2, rid=52)]
    expected += [one("int", i=1, rid=51), one("int", i=1, rid=52)]
    got = _diff(spark, actual, expected)
    for i, (_, _, match) in enumerate(CASES):
        assert got[i] == ((1, 1, 0, [2], []) if match else (0, 2, 1, [1, 2], [1])), CASES[i]
    assert got[50] == (7, 1, 1, [5], [1])
    assert got[51] == got[52] == (0, 1, 1, [1], [1])


def test_results_of_one_task_are_aligned_together(spark, monkeypatch):
    rng = random.Random(4)
    expected = [one("int", i=k % 3, pos=k, rid=7) for k in range(1, 7)]
    actual = [one("int", i=rng.randrange(3), pos=k, rid=i) for i in range(40) for k in range(1, 2 + i % 9)]
    keyed = [with_cell_keys(named_cells(spark.createDataFrame(rows, CELLS), "id")).toPandas()
             .rename(columns={"id": "attempt_id"}) for rows in (actual, expected)]
    for at_once in (10 ** 6, 20, 0):
        monkeypatch.setattr(alignment, "CELLS_AT_ONCE", at_once)
        got = alignment._align(*keyed).set_index("attempt_id")
        assert list(got.index) == list(range(40))
        for i in range(40):
            fits = np.array([[a[6] == e[6] for e in expected] for a in actual if a[0] == i])
            assert got.n_common[i] == _most_pairs(fits) == 6 - len(got.missing[i]) == len(fits) - len(got.extra[i])


def test_results_without_rows_on_one_side(spark):
    cells = spark.createDataFrame([one("int", i=k, pos=k, rid=1) for k in (1, 2)], CELLS)
    golden = spark.createDataFrame([one("int", i=k, pos=k, rid=8) for k in (1, 2, 3)], CELLS).withColumnRenamed("id", "task_id")
    executed = spark.createDataFrame([(1, 9), (2, 8), (3, 9)], "attempt_id long, task_id long")
    cells = cells.withColumnRenamed("id", "attempt_id")
    counts = row_counts(executed, cells, golden)
    got = diff_rows(counts, compare_results(counts, cells, golden)[1], cells, golden).collect()
    assert sorted((r.attempt_id, r.n_common, r.missing, r.extra) for r in got) == [
        (1, 0, [], [1, 2]), (2, 0, [1, 2, 3], []), (3, 0, [], [])]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_results(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    counts = {r.attempt_id: r for r in grading.compare_row_counts(spark, root).collect()}
    matched = {r.attempt_id: r[1] for r in grading.match_results(spark, root).collect()}
    rows = grading.diff_result_rows(spark, root).collect()
    assert sorted(r.attempt_id for r in rows) == sorted(counts)
    for r in rows:
        assert r.n_common + r.n_missing == counts[r.attempt_id].n_expected
        assert r.n_common + r.n_extra == counts[r.attempt_id].n_actual
        assert matched[r.attempt_id] == (not r.missing and not r.extra)
