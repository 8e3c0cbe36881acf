"""Alignment of a result's rows with the expected rows, so one extra row fails itself only.

Rows are paired in order, each at most once, and only if every cell passes the
rule of ``compare.cell_mismatch``.  An alignment with the most pairs is found by
Hirschberg's divide and conquer (1975): memory grows with the rows of one
result, not with their product.  Results that match by position never get here.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.operators.compare import CELL_KEYS, TOLERANCE, named_cells, with_cell_keys

Fits = Callable[[int, int, int], np.ndarray]

# Result rows aligned in one call, and pairs of cells compared at a time.
ROWS_AT_ONCE, CELLS_AT_ONCE = 20_000, 1_000_000


def longest_alignment(n: int, m: int, fits: Fits) -> list[tuple[int, int]]:
    """Pairs of rows of the longest common order; ``fits(i, a, b)`` tells which of a..b-1 row i fits."""
    pairs, todo = [], [(0, n, 0, m)]

    def lengths(rows: range, a: int, b: int, step: int) -> np.ndarray:
        """Longest alignments of ``rows`` with each run of a..b-1 that starts (or, backwards, ends) at its edge."""
        best = np.zeros(b - a + 1, np.int64)
        for i in rows:
            best[1:] = np.maximum(best[1:], best[:-1] + fits(i, a, b)[::step])
            np.maximum.accumulate(best, out=best)
        return best

    while todo:
        top, end, a, b = todo.pop()
        # Rows that fit at either edge can always be paired there.
        while top < end and a < b and fits(top, a, a + 1)[0]:
            pairs.append((top, a))
            top, a = top + 1, a + 1
        while top < end and a < b and fits(end - 1, b - 1, b)[0]:
            end, b = end - 1, b - 1
            pairs.append((end, b))
        if top == end or a == b:
            continue
        if end - top == 1:
            found = np.flatnonzero(fits(top, a, b))
            pairs += [(top, a + int(found[0]))] if len(found) else []
            continue
        middle = (top + end) // 2
        both = lengths(range(top, middle), a, b, 1) + lengths(range(end - 1, middle - 1, -1), a, b, -1)[::-1]
        cut = a + int(both.argmax())
        todo += [(top, middle, a, cut), (middle, end, cut, b)]
    return pairs


def _rows(cells: pd.DataFrame, width: int) -> tuple[pd.DataFrame, dict[str, np.ndarray]]:
    """Rows (``attempt_id``, ``pos``) in order, and their cells as a line of ``width`` for each, by column name."""
    cells = cells.sort_values(["attempt_id", "pos", "name"], kind="stable")
    at = cells.groupby(["attempt_id", "pos"], sort=False, dropna=False).ngroup().to_numpy()
    first = np.searchsorted(at, np.arange(at.max(initial=-1) + 1))
    out = {}
    for key in CELL_KEYS:
        out[key] = np.zeros((len(first), width), cells[key].dtype)
        out[key][at, np.arange(len(at)) - first[at]] = cells[key].to_numpy()
    return cells[["attempt_id", "pos"]].iloc[first], out


def _align(results: pd.DataFrame, golden: pd.DataFrame) -> pd.DataFrame:
    """Align each of some results of one task with the rows that the task expects."""
    golden = golden.assign(attempt_id=0)
    width = max(int(side.groupby(["attempt_id", "pos"], dropna=False).size().max()) for side in (results, golden)
                if len(side))
    (rows, actual), (expected_rows, expected) = _rows(results, width), _rows(golden, width)
    pos, expected_pos = rows["pos"].to_numpy(), expected_rows["pos"].to_numpy()

    def fitting(top: int, end: int, a: int, b: int) -> np.ndarray:
        """Which of the expected rows a..b-1 each of the rows top..end-1 fits."""
        x, y = {k: v[top:end, None] for k, v in actual.items()}, {k: v[None, a:b] for k, v in expected.items()}
        with np.errstate(invalid="ignore"):
            near = x["readable"] & y["readable"] & ~(np.abs(x["number"] - y["number"]) > TOLERANCE)
        equal = np.where(x["is_float"] | y["is_float"], near,
                         np.where(y["is_text"], x["text"] == y["text"], x["value"] == y["value"]))
        return (equal & (x["name"] == y["name"])).all(2)

    # Short results are compared many at a time, a long one row by row.
    together = CELLS_AT_ONCE // (width * max(len(expected_pos), 1))
    tops = np.flatnonzero(np.diff(rows["attempt_id"].to_numpy(), prepend=rows["attempt_id"].iloc[0] - 1)).tolist()
    held, since, until, out = None, 0, 0, []
    for top, end in zip(tops, [*tops[1:], len(pos)]):
        if end - top > together:
            fits = lambda i, a, b: fitting(top + i, top + i + 1, a, b)[0]
        else:
            if end > until:
                since, until = top, top + together
                held = fitting(since, until, 0, len(expected_pos))
            fits = lambda i, a, b: held[top - since + i, a:b]
        pairs = longest_alignment(end - top, len(expected_pos), fits)
        extra, missing = np.ones(end - top, bool), np.ones(len(expected_pos), bool)
        for i, j in pairs:
            extra[i] = missing[j] = False
        out.append((len(pairs), expected_pos[missing], pos[top:end][extra]))
    return pd.DataFrame(out, columns=["n_common", "missing", "extra"]).assign(
        attempt_id=rows["attempt_id"].to_numpy()[tops])


def diff_rows(counts: DataFrame, verdicts: DataFrame, result_cells: DataFrame, golden: DataFrame) -> DataFrame:
    """Rows that each result lacks or has too many: ``missing`` and ``extra`` list their positions.

    ``counts`` and ``verdicts`` are those of ``compare``.  A result whose values
    match by position lacks nothing, and one without rows lacks all.  The others
    are aligned with the rows that their task expects, in groups of results of
    one task: a group holds about ``ROWS_AT_ONCE`` rows, or one longer result.
    """
    none = F.array().cast("array<bigint>")
    matched = (counts.join(verdicts.where("values_match"), "attempt_id")
               .select("attempt_id", F.col("n_actual").alias("n_common"), none.alias("missing"), none.alias("extra")))
    wrong = counts.join(verdicts.where("NOT values_match"), "attempt_id").select("attempt_id", "task_id", "n_actual")
    all_rows = (golden.select("task_id", "pos").distinct().groupBy("task_id")
                .agg(F.array_sort(F.collect_list("pos")).alias("missing")))
    empty = (wrong.where("n_actual = 0").join(all_rows, "task_id")
             .select("attempt_id", F.lit(0).cast("bigint").alias("n_common"), "missing", none.alias("extra")))
    wrong = wrong.where("n_actual > 0")
    groups = wrong.groupBy("task_id").agg(F.ceil(F.sum("n_actual") / ROWS_AT_ONCE).alias("_groups"))
    wrong = wrong.join(groups, "task_id").select(
        "attempt_id", "task_id", F.pmod(F.xxhash64("attempt_id"), F.col("_groups")).alias("_group"))
    actual = named_cells(result_cells.join(wrong.select("attempt_id"), "attempt_id", "left_semi"), "attempt_id")
    actual = with_cell_keys(actual).select("attempt_id", "pos", *CELL_KEYS).join(wrong, "attempt_id")
    expected = (with_cell_keys(named_cells(golden, "task_id")).select("task_id", "pos", *CELL_KEYS)
                .join(wrong.select("task_id", "_group").distinct(), "task_id"))
    aligned = actual.groupBy("task_id", "_group").cogroup(expected.groupBy("task_id", "_group")).applyInPandas(
        _align, "attempt_id bigint, n_common bigint, missing array<bigint>, extra array<bigint>")
    return matched.union(empty).union(aligned).select(
        "attempt_id", "n_common", F.size("missing").cast("bigint").alias("n_missing"),
        F.size("extra").cast("bigint").alias("n_extra"), "missing", "extra")
