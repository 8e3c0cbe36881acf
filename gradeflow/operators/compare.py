"""Positional comparison of query results stored as cells.

A result set is stored long: one row per cell with ``pos`` (row position from
1), ``col_idx``, ``col_name``, ``kind`` ('int', 'float', 'text', 'null') and the
value in ``f64``, ``i64`` or ``txt``.  Actual results are keyed by
``attempt_id``; expected results by ``task_id`` and expanded to the attempts
graded against them.  Everything is a grouped aggregate or an equi-join on
(attempt_id, pos, column name), so no result is ever gathered in one place.

Grading rules: rows are paired by position; column names are compared
lower-cased and, when a lower-cased name repeats within a row, the cell with
the highest ``col_idx`` holds its value.  Cells match under the rule in
``cell_mismatch``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.functions.numbers import parse_number_text, with_float_repr
from gradeflow.functions.text import py_strip

# Largest absolute difference at which two numbers still match.
TOLERANCE = 1e-3

_VALUE = ["kind", "f64", "i64", "txt"]


def position_counts(cells: DataFrame, key: str) -> DataFrame:
    """Number of distinct positions per result: ``key``, ``n``."""
    return cells.select(key, "pos").distinct().groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def row_counts(executed: DataFrame, result_cells: DataFrame, golden: DataFrame) -> DataFrame:
    """Compare result sizes for executed attempts (``attempt_id``, ``task_id``).

    Returns attempt_id, task_id, n_actual, n_expected, same_count; a side
    without cells has 0 rows, so two empty results have the same count.
    """
    actual = position_counts(result_cells, "attempt_id").withColumnRenamed("n", "n_actual")
    expected = position_counts(golden, "task_id").withColumnRenamed("n", "n_expected")
    out = (executed.select("attempt_id", "task_id")
           .join(actual, "attempt_id", "left")
           .join(expected, "task_id", "left"))
    return out.select(
        "attempt_id", "task_id",
        F.coalesce(F.col("n_actual"), F.lit(0)).cast("bigint").alias("n_actual"),
        F.coalesce(F.col("n_expected"), F.lit(0)).cast("bigint").alias("n_expected"),
    ).withColumn("same_count", F.col("n_actual") == F.col("n_expected"))


def named_cells(cells: DataFrame, key: str) -> DataFrame:
    """One cell per (key, pos, lower-cased name), taking the one with the highest col_idx."""
    # col_idx is unique within a position, so the struct maximum is the last column.
    value = F.max(F.struct("col_idx", *_VALUE))
    return (cells.groupBy(key, "pos", F.lower("col_name").alias("column_name"))
                 .agg(value.alias("v"))
                 .select(key, "pos", "column_name", *[F.col(f"v.{c}").alias(c) for c in _VALUE]))


def expected_for(attempts: DataFrame, golden_named: DataFrame) -> DataFrame:
    """Expand a task's expected cells to each attempt graded against it."""
    return (attempts.select("attempt_id", "task_id")
            .join(golden_named, "task_id", "inner")
            .drop("task_id"))


def _number(cell: dict[str, Column]) -> Column:
    """The number that a cell, given by its ``_VALUE`` columns, reads as; else NULL."""
    return (F.when(cell["kind"] == "float", cell["f64"])
             .when(cell["kind"] == "int", cell["i64"].cast("double"))
             .when(cell["kind"] == "text", parse_number_text(cell["txt"])))


def _as_text(prefix: str) -> Column:
    """Value as Python's ``str`` shows it, for ints, text and NULL (floats handled apart)."""
    kind = F.col(f"{prefix}kind")
    return (F.when(kind == "int", F.col(f"{prefix}i64").cast("string"))
             .when(kind == "text", F.coalesce(F.col(f"{prefix}txt"), F.lit("None")))
             .when(kind == "null", F.lit("None")))


def cell_mismatch() -> Column:
    """True when a paired cell (columns ``a_*`` and ``e_*``) fails the grader's rule.

    - Either side a float: both must read as numbers (text parsed as decimal,
      NULL fails) and differ by at most 0.001; NaN never exceeds the tolerance,
      so it matches, and equal infinities match.
    - Else expected text: the actual value rendered as text, both stripped and
      lower-cased, must be equal.
    - Else kinds and values must be equal, NULL equal to NULL.
    A cell present on one side only is a mismatch.
    """
    a_kind, e_kind = F.col("a_kind"), F.col("e_kind")
    # Java compiles no very long methods, so the number beside a float is read in one place for both sides.
    left = a_kind == "float"
    beside = {c: F.when(left, F.col(f"e_{c}")).otherwise(F.col(f"a_{c}")) for c in _VALUE}
    distance = F.abs(F.when(left, F.col("a_f64")).otherwise(F.col("e_f64")) - _number(beside))
    float_ok = F.nanvl(distance, F.lit(0.0)) <= TOLERANCE
    text_ok = F.lower(py_strip(_as_text("a_"))) == F.lower(py_strip(F.coalesce(F.col("e_txt"),
                                                                               F.lit("None"))))
    plain_ok = (a_kind == e_kind) & (
        (e_kind == "null")
        | ((e_kind == "int") & F.col("a_i64").eqNullSafe(F.col("e_i64")))
        | ((e_kind == "text") & F.col("a_txt").eqNullSafe(F.col("e_txt"))))
    ok = (F.when(left | (e_kind == "float"), float_ok)
           # Equal texts, the usual case, need no stripping.
           .when((a_kind == "text") & (e_kind == "text") & (F.col("a_txt") == F.col("e_txt")), True)
           .when(e_kind == "text", text_ok)
           .otherwise(plain_ok))
    both = F.col("in_actual") & F.col("in_expected")
    return ~(both & F.coalesce(ok, F.lit(False)))


# What ``cell_mismatch`` looks at, as plain numbers and flags that are never NULL.
CELL_KEYS = ["name", "readable", "number", "is_float", "is_text", "text", "value"]


def with_cell_keys(named: DataFrame) -> DataFrame:
    """Add ``CELL_KEYS`` to cells, for comparing rows outside a join.

    Names, texts and other values are hashed; they are equal under the rule
    where their hashes are.
    """
    number = _number({c: F.col(c) for c in _VALUE})
    return named.withColumns({
        "name": F.xxhash64("column_name"),
        "readable": number.isNotNull(),
        "number": F.coalesce(number, F.lit(0.0)),
        "is_float": F.col("kind") == "float",
        "is_text": F.col("kind") == "text",
        "text": F.xxhash64(F.lower(py_strip(_as_text("")))),
        "value": F.xxhash64("kind", F.when(F.col("kind") == "int", F.col("i64"))),
    })


def paired_cells(actual_named: DataFrame, expected_named: DataFrame) -> DataFrame:
    """Full outer join of actual and expected cells on (attempt_id, pos, column_name)."""
    a = actual_named.select("attempt_id", "pos", "column_name",
                            *[F.col(c).alias(f"a_{c}") for c in _VALUE],
                            F.lit(True).alias("in_actual"))
    e = expected_named.select("attempt_id", "pos", "column_name",
                              *[F.col(c).alias(f"e_{c}") for c in _VALUE],
                              F.lit(True).alias("in_expected"))
    pairs = a.join(e, ["attempt_id", "pos", "column_name"], "full")
    pairs = pairs.withColumns({
        "in_actual": F.coalesce(F.col("in_actual"), F.lit(False)),
        "in_expected": F.coalesce(F.col("in_expected"), F.lit(False)),
    })
    return pairs.withColumn("mismatch", cell_mismatch())


def render_value(df: DataFrame, prefix: str, target: str) -> DataFrame:
    """Add ``target``: a cell value as text (int digits, float repr, text, 'None')."""
    kind = F.col(f"{prefix}kind")
    tmp = f"_{prefix}repr"
    df = with_float_repr(df, f"{prefix}f64", tmp)
    text = F.when(kind == "float", F.col(tmp)).otherwise(_as_text(prefix))
    return df.withColumn(target, text).drop(tmp)


def mismatched_cells(pairs: DataFrame) -> DataFrame:
    """Failing cells with values rendered as text (NULL for a missing side)."""
    bad = pairs.where("mismatch")
    bad = render_value(bad, "a_", "actual")
    bad = render_value(bad, "e_", "expected")
    return bad.select(
        "attempt_id", "pos", "column_name",
        F.when(F.col("in_actual"), F.col("actual")).alias("actual"),
        F.when(F.col("in_expected"), F.col("expected")).alias("expected"))


def judge(executed: DataFrame, result_cells: DataFrame, golden: DataFrame) -> DataFrame:
    """Sizes and verdict of every executed attempt (``attempt_id``, ``task_id``).

    Adds ``values_match`` to the columns of ``row_counts``.  Result cells move
    once, to their attempt; each is compared there with the one cell that its
    task expects in that place.  A result matches if every cell does and there
    are as many as expected, so expected cells need no copy for each attempt.
    """
    expected = named_cells(golden, "task_id")
    sizes = expected.groupBy("task_id", "pos").agg(F.count(F.lit(1)).alias("n")).groupBy("task_id").agg(
        F.count(F.lit(1)).alias("n_expected"), F.sum("n").alias("_expected_cells"))
    attempts = executed.select("attempt_id", "task_id")
    cells = result_cells.join(attempts, "attempt_id").select(
        "attempt_id", "task_id", "pos", F.lower("col_name").alias("column_name"), "col_idx",
        *[F.col(c).alias(f"a_{c}") for c in _VALUE], F.lit(True).alias("in_actual"))
    paired = cells.join(expected.select("task_id", "pos", "column_name", *[F.col(c).alias(f"e_{c}") for c in _VALUE],
                                        F.lit(True).alias("in_expected")), ["task_id", "pos", "column_name"], "left")
    paired = paired.withColumn("in_expected", F.coalesce("in_expected", F.lit(False)))
    # The last column of a name holds its value; the lowest bit says whether that one matches.
    last = F.max(F.coalesce("col_idx", F.lit(-1)).cast("bigint") * 2 + F.when(cell_mismatch(), 0).otherwise(1))
    results = (paired.groupBy("attempt_id", "pos", "column_name").agg(last.alias("last"))
               .groupBy("attempt_id", "pos").agg(F.count(F.lit(1)).alias("n"), F.sum(F.pmod("last", F.lit(2))).alias("good"))
               .groupBy("attempt_id").agg(F.count(F.lit(1)).alias("n_actual"), F.sum("n").alias("_cells"),
                                          F.sum("good").alias("_good")))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    same_cells = (number("_good") == number("_cells")) & (number("_good") == number("_expected_cells"))
    return (attempts.join(results, "attempt_id", "left").join(sizes, "task_id", "left")
            .select("attempt_id", "task_id", number("n_actual").alias("n_actual"),
                    number("n_expected").alias("n_expected"), same_cells.alias("_same_cells"))
            .withColumn("same_count", F.col("n_actual") == F.col("n_expected"))
            .withColumn("values_match", F.col("same_count") & F.col("_same_cells")).drop("_same_cells"))


def compare_results(counts: DataFrame, result_cells: DataFrame, golden: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Grade attempts with the right row count cell by cell.

    Returns (pairs, verdicts): ``pairs`` holds every paired cell of those
    attempts with its ``mismatch`` flag; ``verdicts`` has one row per attempt
    in ``counts`` with ``values_match`` (false when counts differ).
    """
    same = counts.where("same_count").select("attempt_id", "task_id")
    actual = named_cells(result_cells.join(same.select("attempt_id"), "attempt_id", "left_semi"),
                         "attempt_id")
    expected = expected_for(same, named_cells(golden, "task_id"))
    pairs = paired_cells(actual, expected)
    return pairs, judge(counts, result_cells, golden).select("attempt_id", "values_match")


def align_results(executed: DataFrame, result_cells: DataFrame, golden: DataFrame) -> DataFrame:
    """Pair result rows with expected rows by position and compare their column-name sets."""
    def names(cells: DataFrame, key: str) -> DataFrame:
        return (cells.groupBy(key, "pos")
                     .agg(F.array_sort(F.collect_set(F.lower("col_name"))).alias("columns")))

    actual = names(result_cells.join(executed.select("attempt_id"), "attempt_id", "left_semi"),
                   "attempt_id").select("attempt_id", "pos",
                                        F.col("columns").alias("actual_columns"))
    expected = (executed.select("attempt_id", "task_id")
                .join(names(golden, "task_id"), "task_id", "inner")
                .select("attempt_id", "pos", F.col("columns").alias("expected_columns")))
    both = actual.join(expected, ["attempt_id", "pos"], "full")
    empty = F.array().cast("array<string>")
    return both.select(
        "attempt_id", "pos",
        F.col("actual_columns").isNotNull().alias("in_actual"),
        F.col("expected_columns").isNotNull().alias("in_expected"),
        F.coalesce(F.col("actual_columns"), empty).alias("actual_columns"),
        F.coalesce(F.col("expected_columns"), empty).alias("expected_columns"),
        F.coalesce(F.col("actual_columns") == F.col("expected_columns"), F.lit(False))
         .alias("same_columns"))
