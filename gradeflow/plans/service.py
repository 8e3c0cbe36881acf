"""Load of the grading service: what was open while attempts came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.operators.slices import running_totals
from gradeflow.sources.tables import Tables

# Order of what happens at one moment: intervals include both of their ends.
_OPENS, _ASKED, _CLOSES = 0, 1, 2


def _ends(intervals: DataFrame, start: str, end: str, *keep: str) -> DataFrame:
    """Each interval as two rows: ``at``, ``phase`` and ``change`` (1 or -1)."""
    ends = F.array(F.struct(F.col(start).alias("at"), F.lit(_OPENS).alias("phase"), F.lit(1).alias("change")),
                   F.struct(F.col(end).alias("at"), F.lit(_CLOSES).alias("phase"), F.lit(-1).alias("change")))
    return intervals.select(*keep, F.explode(ends).alias("e")).select(*keep, "e.*")


def service_load(spark: SparkSession, root: str) -> DataFrame:
    """Episodes, and models with an episode, that were open when each attempt was submitted.

    An episode is open from its request to the last submission of any of its
    attempts.  Openings and closings are added up along time, so no attempt is
    compared with an episode.  A model counts from the moment when its number of
    open episodes leaves 0 until it is 0 again.
    """
    t = Tables(spark, root)
    attempts = t.attempts.dropDuplicates(["attempt_id"])
    last = attempts.groupBy("episode_id").agg(F.max("submitted_at").alias("last"))
    opened = (t.episodes.dropDuplicates(["episode_id"]).join(last, "episode_id")
              .where("requested_at <= last"))
    episodes = _ends(opened, "requested_at", "last", "model")
    by_model = running_totals(episodes, ["at", "phase"], {"open": "change"}, by=("model",))
    models = by_model.where("(change = 1 AND open = 1) OR (change = -1 AND open = 0)")
    none = F.lit(None).cast("bigint").alias("attempt_id")
    timeline = (episodes.select("at", "phase", F.col("change").alias("episode"), F.lit(0).alias("model"), none)
                .union(models.select("at", "phase", F.lit(0), "change", none))
                .union(attempts.select("submitted_at", F.lit(_ASKED), F.lit(0), F.lit(0), "attempt_id")))
    totals = running_totals(timeline, ["at", "phase"], {"open_episodes": "episode", "open_models": "model"})
    return totals.where("attempt_id IS NOT NULL").select(
        "attempt_id", F.col("at").alias("submitted_at"), "open_episodes", "open_models")
