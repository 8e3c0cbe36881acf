"""Cell rules, positional verdicts and their independence from partitioning, on built rows."""

import re

import pytest
from pyspark.sql import functions as F

from gradeflow.operators.compare import compare_results, judge, mismatched_cells, row_counts

CELLS = "id bigint, pos bigint, col_idx int, col_name string, kind string, f64 double, i64 bigint, txt string"


def _cells(spark, rows, key):
    return spark.createDataFrame(rows, CELLS).withColumnRenamed("id", key)


def _verdicts(spark, actual_rows, expected_rows, partitions=None):
    actual = _cells(spark, actual_rows, "attempt_id")
    golden = _cells(spark, expected_rows, "task_id")
    if partitions:
        actual = actual.repartition(partitions)
    ids = sorted({r[0] for r in actual_rows} | {1})
    executed = spark.createDataFrame([(i, 7) for i in ids], "attempt_id bigint, task_id bigint")
    golden = golden.withColumn("task_id", F.lit(7).cast("bigint"))
    counts = row_counts(executed, actual, golden)
    pairs, verdicts = compare_results(counts, actual, golden)
    return {r.attempt_id: r.values_match for r in verdicts.collect()}, pairs


def one(kind, f=None, i=None, t=None, name="v", pos=1, idx=1, rid=1):
    return (rid, pos, idx, name, kind, f, i, t)


# (actual cell, expected cell, match?) - the grader's cell rules.
CASES = [
    (one("float", f=50.0004), one("float", f=50.0), True),
    (one("float", f=50.01), one("float", f=50.0), False),
    (one("text", t="50"), one("float", f=50.0), True),
    (one("int", i=50), one("text", t="50"), True),
    (one("text", t="50"), one("int", i=50), False),
    (one("null"), one("null"), True),
    (one("null"), one("float", f=1.0), False),
    (one("text", t="abc"), one("float", f=1.0), False),
    (one("float", f=float("inf")), one("float", f=float("inf")), True),
    (one("float", f=float("inf")), one("float", f=float("-inf")), False),
    (one("float", f=float("nan")), one("float", f=3.0), True),
    (one("text", t=" Hello\t"), one("text", t="hello"), True),
    (one("null"), one("text", t="None"), True),
    (one("int", i=51), one("int", i=50), False),
    (one("text", t=" nan "), one("float", f=2.0), True),
]


@pytest.mark.parametrize("actual,expected,match", CASES)
def test_cell_rule(spark, actual, expected, match):
    verdicts, _ = _verdicts(spark, [actual], [expected])
    assert verdicts[1] is match


def test_names_case_and_order_do_not_matter(spark):
    actual = [one("int", i=1, name="A", idx=2), one("text", t="x", name="b", idx=1)]
    expected = [one("int", i=1, name="a", idx=1), one("text", t="x", name="B", idx=2)]
    assert _verdicts(spark, actual, expected)[0][1] is True


def test_extra_or_missing_column_fails(spark):
    expected = [one("int", i=1, name="a")]
    assert _verdicts(spark, expected + [one("int", i=2, name="b", idx=2)], expected)[0][1] is False


def test_repeated_name_keeps_last_column(spark):
    actual = [one("int", i=9, name="a", idx=1), one("int", i=1, name="A", idx=2)]
    assert _verdicts(spark, actual, [one("int", i=1, name="a")])[0][1] is True


def test_row_order_matters(spark):
    expected = [one("int", i=1, pos=1), one("int", i=2, pos=2)]
    swapped = [one("int", i=2, pos=1), one("int", i=1, pos=2)]
    assert _verdicts(spark, swapped, expected)[0][1] is False


def test_two_empty_results_match(spark):
    executed = spark.createDataFrame([(1, 7)], "attempt_id bigint, task_id bigint")
    empty = spark.createDataFrame([], CELLS)
    counts = row_counts(executed, empty.withColumnRenamed("id", "attempt_id"),
                        empty.withColumnRenamed("id", "task_id"))
    _, verdicts = compare_results(counts, empty.withColumnRenamed("id", "attempt_id"),
                                  empty.withColumnRenamed("id", "task_id"))
    assert [tuple(r) for r in verdicts.collect()] == [(1, True)]


def test_verdicts_do_not_depend_on_partitioning(spark):
    expected = [one("int", i=k, pos=k) for k in range(1, 40)]
    actual = [(rid, p, c, n, k, f, i if rid % 3 else (i or 0) + 1, t)
              for rid in range(1, 30) for (_, p, c, n, k, f, i, t) in expected]
    base, _ = _verdicts(spark, actual, expected)
    for parts in (1, 3, 17):
        assert _verdicts(spark, actual, expected, parts)[0] == base


def test_mismatch_rendering(spark):
    _, pairs = _verdicts(spark, [one("float", f=1e16), one("int", i=3, name="w", idx=2)],
                         [one("float", f=1.0), one("int", i=3, name="w", idx=2),
                          one("int", i=4, name="z", idx=3)])
    got = sorted(tuple(r) for r in mismatched_cells(pairs).collect())
    assert got == [(1, 1, "v", "1e+16", "1.0"), (1, 1, "z", None, "4")]
