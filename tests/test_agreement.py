"""Agreement between results and between models, on rows worked out by hand and against plain Python."""

import math
import os
from collections import defaultdict

from gradeflow.operators.consensus import top_results
from gradeflow.plans import episodes, grading
from gradeflow.sources.tables import Tables

CELLS = ("attempt_id bigint, pos bigint, col_idx int, col_name string, kind string, f64 double, i64 bigint, "
         "txt string")


def test_top_result_by_attempts_then_models_then_id(spark):
    def num(attempt, value, name="v", idx=1, pos=1):
        return attempt, pos, idx, name, "float", value, None, None

    cells = spark.createDataFrame([
        # Task 1: attempts 1-3 agree: case of names, column order, signed zero and NaN do not count.
        num(1, 0.0, "A", 1), num(1, math.nan, "b", 2), num(2, math.nan, "B", 1), num(2, -0.0, "a", 2),
        num(3, 5.0, "a", 1), num(3, 0.0, "A", 2), num(3, math.nan, "b", 3), num(4, 1.0),
        # Task 2: two results with two attempts each; the later one comes from two models.
        num(10, 1.0), num(11, 1.0), num(12, 2.0), num(13, 2.0),
        # Task 3: the integer 1 is not the float 1.0; attempts 22 and 23 returned no rows.
        num(20, 1.0), (21, 1, 1, "v", "int", None, 1, None)], CELLS)
    attempts = spark.createDataFrame(
        [(1, 1, "x", False), (2, 1, "y", False), (3, 1, "x", False), (4, 1, "x", True),
         (10, 2, "x", True), (11, 2, "x", True), (12, 2, "x", False), (13, 2, "y", False),
         (20, 3, "x", False), (21, 3, "x", False), (22, 3, "x", True), (23, 3, "x", True)],
        "attempt_id bigint, task_id bigint, model string, values_match boolean")
    assert sorted(map(tuple, top_results(attempts, cells).collect())) == [
        (1, 4, 2, 3, 2, 1, False, 1), (2, 4, 2, 2, 2, 12, False, 2), (3, 4, 3, 2, 1, 22, True, 2)]


def test_audit_matches_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    results = defaultdict(dict)
    for c in sorted(Tables(spark, root).result_cells.collect(), key=lambda c: c.col_idx):
        value = {"float": c.f64, "int": c.i64, "text": c.txt}.get(c.kind)
        value = "nan" if value != value else value
        results[c.attempt_id][c.pos, c.col_name.lower()] = c.kind, value
    match = {r.attempt_id: r.values_match for r in grading.match_results(spark, root).collect()}
    given = defaultdict(lambda: defaultdict(list))
    for r in grading.grading(spark, root).executed.select("attempt_id", "task_id", "model").collect():
        given[r.task_id][frozenset(results[r.attempt_id].items())].append((r.attempt_id, r.model))
    want = []
    for task, groups in given.items():
        everyone = [a for group in groups.values() for a, _ in group]
        n, models, first = max((len(g), len({m for _, m in g}), -min(g)[0]) for g in groups.values())
        want.append((task, len(everyone), len(groups), n, models, -first, match[-first],
                     sum(match[a] for a in everyone)))
    assert sorted(map(tuple, grading.audit_expected_results(spark, root).collect())) == sorted(want)


def test_models_meet_on_shared_tasks_only(spark):
    summary = spark.createDataFrame(
        [("b", "t1", 0.5), ("b", "t1", 0.2), ("b", "t1", 0.2), ("a", "t1", 0.3),  # Equal means: 0.9 / 3 and 0.3.
         ("a", "t2", 0.999), ("b", "t2", 0.001), ("a", "t3", 0.9), ("c", "t2", 0.999), ("c", "t4", 0.5),
         ("d", "t5", 0.5)], "model string, task_name string, score double")
    got = {(r.model_a, r.model_b): tuple(r)[2:6] + (round(r.average_a, 9), round(r.average_b, 9))
           for r in episodes.head_to_head(summary).collect()}
    assert got == {("a", "b"): (2, 1, 0, 1, 0.6495, 0.1505), ("a", "c"): (1, 0, 0, 1, 0.999, 0.999),
                   ("b", "c"): (1, 0, 1, 0, 0.001, 0.999)}
