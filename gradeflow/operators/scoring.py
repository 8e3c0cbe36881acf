"""Partial-credit scoring of graded attempts.

Credit is kept in integer thousandths until the end, so sums are exact and the
reward needs no floating-point rounding: 200 for valid syntax, 300 for running,
300 for the right row count and 200 for an exact match; the total is clamped
to [1, 999] and divided by 1000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Credit per component, in thousandths.
SYNTAX_CREDIT = 200
EXECUTES_CREDIT = 300
ROW_COUNT_CREDIT = 300
EXACT_CREDIT = 200
# Clamp of the total, in thousandths.
MIN_REWARD = 1
MAX_REWARD = 999


def score(df: DataFrame) -> DataFrame:
    """Add the four components and ``reward`` from ``syntax_ok``, ``executes``,
    ``same_count`` and ``values_match`` (NULL read as false)."""
    def flag(name: str):
        return F.coalesce(F.col(name), F.lit(False))

    sv = F.when(flag("syntax_ok"), SYNTAX_CREDIT).otherwise(0)
    ex = F.when(flag("executes"), EXECUTES_CREDIT).otherwise(0)
    rc = F.when(flag("executes") & flag("same_count"), ROW_COUNT_CREDIT).otherwise(0)
    em = F.when(flag("executes") & flag("same_count") & flag("values_match"),
                EXACT_CREDIT).otherwise(0)
    scored = df.withColumns({"_sv": sv, "_ex": ex, "_rc": rc, "_em": em})
    total = F.col("_sv") + F.col("_ex") + F.col("_rc") + F.col("_em")
    clamped = F.greatest(F.lit(MIN_REWARD), F.least(F.lit(MAX_REWARD), total))
    return scored.withColumns({
        "syntax_valid": F.col("_sv") / F.lit(1000.0),
        "executes_credit": F.col("_ex") / F.lit(1000.0),
        "row_count_correct": F.col("_rc") / F.lit(1000.0),
        "exact_match": F.col("_em") / F.lit(1000.0),
        "reward": clamped / F.lit(1000.0),
    }).drop("_sv", "_ex", "_rc", "_em")
