"""Agreement between results: which one most attempts at a task gave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.operators.compare import named_cells


def result_signatures(cells: DataFrame) -> DataFrame:
    """Two numbers per ``attempt_id`` that are equal for equal results.

    Results are equal when they hold the same cells by position and lower-cased
    name, with the same kind and value; NaN equals NaN and 0.0 equals -0.0.  The
    numbers add up 64-bit hashes of the cells, so a result of any size is
    summed up where it lies and the order of its cells does not count.
    """
    named = named_cells(cells, "attempt_id").withColumn(
        "f64", F.when(F.col("f64") == 0, F.lit(0.0)).otherwise(F.col("f64")))
    sums = [F.sum(F.xxhash64(F.lit(seed), "pos", "column_name", "kind", "f64", "i64", "txt").cast("decimal(38,0)"))
            .alias(f"sign{seed}") for seed in (1, 2)]
    return named.groupBy("attempt_id").agg(*sums)


def top_results(attempts: DataFrame, cells: DataFrame) -> DataFrame:
    """Per ``task_id``: the result that most attempts gave, and whether it is the expected one.

    ``attempts`` has ``attempt_id``, ``task_id``, ``model`` and ``values_match``.
    On a tie the result from more models leads, then the one with the smallest
    ``attempt_id``.  Attempts without cells share the empty result.
    """
    sign = ["sign1", "sign2"]
    given = attempts.join(result_signatures(cells), "attempt_id", "left").fillna(0, sign)
    # Models first, so that the most common result is counted in parts.
    by_model = given.groupBy("task_id", *sign, "model").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("values_match").alias("expected"),
        F.min(F.struct("attempt_id", "values_match")).alias("first"))
    results = by_model.groupBy("task_id", *sign).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("models"), F.sum("expected").alias("expected"),
        F.min("first").alias("first"))
    lead = F.max(F.struct("n", "models", (-F.col("first.attempt_id")).alias("_"), "first"))
    return results.groupBy("task_id").agg(
        F.sum("n").alias("n_attempts"), F.count(F.lit(1)).alias("n_results"), lead.alias("top"),
        F.sum("expected").alias("expected_attempts")).select(
        "task_id", "n_attempts", "n_results", F.col("top.n").alias("top_attempts"),
        F.col("top.models").alias("top_models"), F.col("top.first.attempt_id").alias("top_attempt_id"),
        F.col("top.first.values_match").alias("matches_expected"), "expected_attempts")
