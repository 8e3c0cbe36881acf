"""Episode bookkeeping: which task a request gets, which steps count, and episode state.

An episode is a reset request followed by up to five graded steps.  These
operators rebuild the per-episode state machine of the grading service as
grouped and windowed DataFrame jobs over the request and attempt logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.operators.ordering import number_rows, top_per_group

# Steps an episode may take before it ends without an exact match.
MAX_STEPS = 5
# Score of an episode (or best reward) before any step, and the lowest reward.
FLOOR_REWARD = 0.001
# An episode whose score reaches this counts as a success.
SUCCESS_THRESHOLD = 0.8


def resolve_tasks(episodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Give each distinct request its task: by exact name, else seed mod n, else session rotation.

    Returns episode_id, session_id, requested_at, model, task_id, task_name,
    difficulty and branch ('name', 'seed' or 'rotation').  ``n`` is the number
    of catalog tasks; rotation numbers a session's rotation-branch requests by
    (requested_at, episode_id) from 0.
    """
    eps = episodes.distinct()
    tasks = catalog.select("task_id", "task_name", "difficulty")
    n_tasks = catalog.select(F.count(F.lit(1))).scalar()
    by_name = tasks.select(F.col("task_name").alias("_name"), F.col("task_id").alias("_named_id"))
    eps = eps.join(by_name, eps["task_name"] == by_name["_name"], "left").drop("_name")
    eps = eps.withColumn(
        "branch",
        F.when(F.col("_named_id").isNotNull(), F.lit("name"))
         .when(F.col("seed").isNotNull(), F.lit("seed"))
         .otherwise(F.lit("rotation")))
    direct = eps.where(F.col("branch") != "rotation").withColumn(
        "task_id",
        F.when(F.col("branch") == "name", F.col("_named_id"))
         .otherwise(F.pmod(F.col("seed"), n_tasks)))
    rotating = number_rows(eps.where(F.col("branch") == "rotation"),
                           ["requested_at", "episode_id"], by=["session_id"], name="_turn")
    rotating = rotating.withColumn("task_id", F.pmod(F.col("_turn") - 1, n_tasks)).drop("_turn")
    cols = ["episode_id", "session_id", "requested_at", "model", "task_id", "branch"]
    resolved = direct.select(*cols).unionByName(rotating.select(*cols))
    return resolved.join(tasks, "task_id", "inner").select(
        "episode_id", "session_id", "requested_at", "model", "task_id", "task_name",
        "difficulty", "branch")


def assign_tasks(episodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report columns of ``resolve_tasks``: episode, session, model, task, difficulty, branch."""
    return resolve_tasks(episodes, catalog).select(
        "episode_id", "session_id", "model", "task_id", "difficulty", "branch")


def trim_episodes(scored: DataFrame, max_steps: int = MAX_STEPS, by: tuple[str, ...] = ("episode_id",)) -> DataFrame:
    """Number steps by (seq, submitted_at, attempt_id) and keep those an episode would accept.

    A step is kept when its number is at most ``max_steps`` and no earlier
    step of the episode matched exactly; ``done`` marks an exact match or the
    last allowed step.  Expects one row per attempt with ``exact_match``.
    ``by`` names what makes an episode, here and below: with a version beside
    its id, an episode is worked out as it stood at each version.
    """
    first = top_per_group(scored, list(by), ["seq", "submitted_at", "attempt_id"],
                          max_steps, name="step_number")
    earlier = Window.partitionBy(*by).orderBy("step_number").rowsBetween(
        Window.unboundedPreceding, -1)
    exact = F.col("exact_match") > 0
    kept = (first.withColumn("_solved_before", F.max(exact).over(earlier))
                 .where(~F.coalesce(F.col("_solved_before"), F.lit(False)))
                 .drop("_solved_before"))
    return kept.withColumn("done", exact | (F.col("step_number") == max_steps))


def episode_rollup(kept: DataFrame, by: tuple[str, ...] = ("episode_id",)) -> DataFrame:
    """Per episode with kept steps: count, last step's done flag and query, best reward, history."""
    return kept.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("steps"),
        F.max_by("done", "step_number").alias("last_done"),
        F.max_by("query", "step_number").alias("last_query"),
        F.max("reward").alias("best"),
        F.max(F.col("exact_match") > 0).alias("any_exact"),
        F.min("submitted_at").alias("first_step_at"),
        F.max("submitted_at").alias("last_step_at"),
        F.transform(F.array_sort(F.collect_list(F.struct("step_number", "reward"))),
                    lambda s: s.getField("reward")).alias("rewards"),
    )


def episode_state(resolved: DataFrame, kept: DataFrame, max_steps: int = MAX_STEPS,
                  by: tuple[str, ...] = ("episode_id",)) -> DataFrame:
    """Latest state of every episode, with the defaults of an episode that has no steps."""
    roll = episode_rollup(kept, by)
    joined = resolved.join(roll, list(by), "left")
    return joined.select(
        *by, "task_name", "difficulty",
        F.coalesce(F.col("steps"), F.lit(0)).cast("int").alias("step_number"),
        F.lit(max_steps).cast("int").alias("max_steps"),
        F.coalesce(F.col("last_done"), F.lit(False)).alias("done"),
        F.greatest(F.coalesce(F.col("best"), F.lit(FLOOR_REWARD)), F.lit(FLOOR_REWARD))
         .alias("best_reward"),
        F.col("last_query").alias("current_query"))


def episode_summary(resolved: DataFrame, kept: DataFrame,
                    threshold: float = SUCCESS_THRESHOLD) -> DataFrame:
    """Per episode: best kept reward as score, success (score >= threshold), solved, steps, rewards."""
    roll = episode_rollup(kept)
    joined = resolved.join(roll, "episode_id", "left")
    score = F.coalesce(F.col("best"), F.lit(FLOOR_REWARD))
    return joined.select(
        "episode_id", "model", "task_name", "difficulty", "task_id",
        score.alias("score"),
        (score >= threshold).alias("success"),
        F.coalesce(F.col("any_exact"), F.lit(False)).alias("solved"),
        F.coalesce(F.col("steps"), F.lit(0)).cast("int").alias("steps"),
        F.coalesce(F.col("rewards"), F.array().cast("array<double>")).alias("rewards"))


def running_best(kept: DataFrame) -> DataFrame:
    """Best reward so far at every kept step (never falls, at least the floor)."""
    upto = Window.partitionBy("episode_id").orderBy("step_number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return kept.select(
        "attempt_id", "episode_id", "step_number", "reward",
        F.greatest(F.max("reward").over(upto), F.lit(FLOOR_REWARD)).alias("best_reward"))


def with_previous_step(kept: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``prev_<c>`` holding each column of the episode's previous kept step (NULL on step 1)."""
    w = Window.partitionBy("episode_id").orderBy("step_number")
    return kept.withColumns({f"prev_{c}": F.lag(c).over(w) for c in columns})
