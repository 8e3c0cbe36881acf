"""Episode-level reports built on the kept steps of the grading pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeflow.functions.numbers import with_fixed
from gradeflow.operators import episodes as ep
from gradeflow.operators.ordering import number_rows, top_per_group
from gradeflow.operators.render import render_results as render_feedback
from gradeflow.plans.grading import Grading, grading
from gradeflow.session import checkpoint_dir, scratch_path, stored

# Sections of the prompt shown to the model, in order.
PROMPT_CLOSING = "Return the corrected SQL:"


def running_best(spark: SparkSession, root: str) -> DataFrame:
    """Best reward so far at every kept step."""
    return ep.running_best(grading(spark, root).kept)


def episode_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every requested episode, with or without steps."""
    g = grading(spark, root)
    return ep.episode_state(g.resolved, g.kept)


def _summary(g: Grading) -> DataFrame:
    return ep.episode_summary(g.resolved, g.kept)


def episode_summary(spark: SparkSession, root: str) -> DataFrame:
    """Score, success, exact solve, step count and reward history per episode."""
    return _summary(grading(spark, root)).select(
        "episode_id", "model", "task_name", "score", "success", "solved", "steps", "rewards")


def score_report(spark: SparkSession, root: str) -> DataFrame:
    """Average episode score per (model, task), per model and overall."""
    s = _summary(grading(spark, root))
    rolled = s.rollup("model", "task_name").agg(
        F.avg("score").alias("average_score"),
        F.count(F.lit(1)).alias("episodes"),
        F.avg(F.col("success").cast("double")).alias("success_rate"),
        F.avg(F.col("solved").cast("double")).alias("solved_rate"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, F.lit("model_task"))
              .when(F.col("_g") == 1, F.lit("model")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "model", "task_name", "average_score",
                         "episodes", "success_rate", "solved_rate")


def episode_durations(spark: SparkSession, root: str) -> DataFrame:
    """Time from each request to its last kept step."""
    g = grading(spark, root)
    roll = ep.episode_rollup(g.kept)
    out = g.resolved.join(roll, "episode_id", "inner")
    seconds = (F.unix_micros("last_step_at") - F.unix_micros("requested_at")) / F.lit(1e6)
    return out.select("episode_id", "model", "requested_at", "first_step_at", "last_step_at",
                      seconds.alias("seconds"))


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Models ranked by average episode score, with success, solve rates and steps to solve."""
    s = _summary(grading(spark, root))
    per_model = s.groupBy("model").agg(
        F.count(F.lit(1)).alias("episodes"),
        # Whole thousandths add up exactly, so equal models tie in every run.
        (F.sum(F.round(F.col("score") * 1000).cast("bigint")) / F.count(F.lit(1)) / 1000).alias("average_score"),
        F.avg(F.col("success").cast("double")).alias("success_rate"),
        F.avg(F.col("solved").cast("double")).alias("solved_rate"),
        F.avg(F.when(F.col("solved"), F.col("steps"))).alias("mean_steps_to_solve"))
    ranked = number_rows(per_model, [F.col("average_score").desc(), F.col("model").asc()],
                         name="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "model", "episodes",
                         "average_score", "success_rate", "solved_rate", "mean_steps_to_solve")


def head_to_head(summary: DataFrame) -> DataFrame:
    """Every two models compared on the tasks that both have tried.

    ``summary`` has ``model``, ``task_name`` and ``score``, one row per episode.
    A model's result on a task is its mean score there.  Scores are whole
    thousandths, so means are compared exactly, as products of integers.
    """
    results = summary.groupBy("model", "task_name").agg(
        F.sum(F.round(F.col("score") * 1000).cast("bigint")).cast("decimal(18,0)").alias("milli"),
        F.count(F.lit(1)).cast("decimal(18,0)").alias("n"))
    checkpoint_dir(summary.sparkSession)
    results = results.checkpoint(eager=True)  # One row per model and task, read for both sides.
    a, b = (results.select("task_name", *[F.col(c).alias(f"{c}_{side}") for c in ("model", "milli", "n")])
            for side in "ab")
    left, right = F.col("milli_a") * F.col("n_b"), F.col("milli_b") * F.col("n_a")
    mean = lambda side: F.avg(F.col(f"milli_{side}").cast("double") / F.col(f"n_{side}").cast("double") / 1000)
    return a.join(b, "task_name").where("model_a < model_b").groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if(left > right).alias("wins_a"),
        F.count_if(left < right).alias("wins_b"), F.count_if(left == right).alias("ties"),
        mean("a").alias("average_a"), mean("b").alias("average_b"))


def model_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Every two models compared on shared tasks, so that neither gains from easier ones."""
    return head_to_head(_summary(grading(spark, root)))


def task_difficulty_report(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog task: how many episodes, how often and how fast they solve it."""
    g = grading(spark, root)
    s = _summary(g)
    per_task = s.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.avg(F.col("solved").cast("double")).alias("solved_rate"),
        F.avg(F.col("success").cast("double")).alias("success_rate"),
        F.avg("score").alias("average_score"),
        F.avg(F.when(F.col("solved"), F.col("steps"))).alias("mean_steps_to_solve"))
    catalog = g.t.repair_tasks.select("task_id", "task_name", "difficulty")
    out = catalog.join(per_task, "task_id", "left")
    return out.select("task_id", "task_name", "difficulty",
                      F.coalesce(F.col("episodes"), F.lit(0)).alias("episodes"),
                      "solved_rate", "success_rate", "average_score", "mean_steps_to_solve")


def difficulty_model_cube(spark: SparkSession, root: str) -> DataFrame:
    """Average episode score for every combination of model and difficulty, with subtotals."""
    s = _summary(grading(spark, root))
    return s.cube("model", "difficulty").agg(
        F.avg("score").alias("average_score"),
        F.count(F.lit(1)).alias("episodes"),
        F.count_if("solved").alias("solved"))


def reward_by_step(spark: SparkSession, root: str) -> DataFrame:
    """How reward develops with the step number, per model."""
    k = grading(spark, root).kept
    return k.groupBy("model", "step_number").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.avg("reward").alias("mean_reward"),
        F.avg((F.col("exact_match") > 0).cast("double")).alias("exact_share"),
        F.avg((~F.col("executes")).cast("double")).alias("error_share"))


def pass_at_k(spark: SparkSession, root: str, max_k: int = ep.MAX_STEPS) -> DataFrame:
    """Share of each model's episodes solved exactly within the first k steps, k = 1..max_k."""
    g = grading(spark, root)
    first_exact = (g.kept.where(F.col("exact_match") > 0)
                   .groupBy("episode_id").agg(F.min("step_number").alias("solved_at")))
    eps = g.resolved.select("episode_id", "model").join(first_exact, "episode_id", "left")
    per_model = eps.groupBy("model", "solved_at").agg(F.count(F.lit(1)).alias("n"))
    ks = per_model.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(max_k))))
    out = ks.groupBy("model", "k").agg(
        F.sum("n").alias("episodes"),
        F.sum(F.when(F.col("solved_at") <= F.col("k"), F.col("n")).otherwise(0))
         .alias("solved_within"))
    return out.select("model", F.col("k").cast("int").alias("k"),
                      F.col("episodes").cast("bigint").alias("episodes"),
                      F.col("solved_within").cast("bigint").alias("solved_within"),
                      (F.col("solved_within") / F.col("episodes")).alias("pass_rate"))


def feedback_gain(spark: SparkSession, root: str) -> DataFrame:
    """How often a step's reward beats, equals or falls below the previous step's."""
    k = ep.with_previous_step(grading(spark, root).kept, ["reward"])
    pairs = k.where((F.col("step_number") >= 2) & F.col("prev_reward").isNotNull())
    delta = F.col("reward") - F.col("prev_reward")
    return pairs.groupBy("model", "difficulty").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(delta > 0).alias("improved"),
        F.count_if(delta == 0).alias("same"),
        F.count_if(delta < 0).alias("worse"),
        F.avg(delta).alias("mean_delta"))


def repeated_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Per model: later steps that resubmit the previous step's query unchanged."""
    k = ep.with_previous_step(grading(spark, root).kept, ["query"])
    later = F.col("step_number") >= 2
    repeat = later & F.col("query").eqNullSafe(F.col("prev_query"))
    out = k.groupBy("model").agg(F.count_if(later).alias("later_steps"),
                                 F.count_if(repeat).alias("repeats"))
    return out.withColumn("repeat_share", F.when(F.col("later_steps") > 0,
                                                 F.col("repeats") / F.col("later_steps")))


def weekly_score_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean reward and exact-match share of kept steps per model and UTC week (Monday start)."""
    k = grading(spark, root).kept
    day = F.floor(F.unix_micros("submitted_at") / F.lit(86_400_000_000)).cast("int")
    # 1970-01-01 was a Thursday, three days after a Monday.
    monday = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))
    return (k.withColumn("week_start", monday)
             .groupBy("model", "week_start").agg(
                 F.count(F.lit(1)).alias("attempts"),
                 F.avg("reward").alias("mean_reward"),
                 F.avg((F.col("exact_match") > 0).cast("double")).alias("exact_share")))


def sample_attempts_for_review(spark: SparkSession, root: str, size: int = 100,
                               seed: int = 17) -> DataFrame:
    """A uniform sample of ``size`` kept steps per model, reproducible for a fixed seed.

    Each attempt gets a pseudo-random key from a seeded hash of its id; the
    ``size`` smallest keys per model form a uniform sample without replacement.
    """
    k = grading(spark, root).kept
    keyed = k.withColumn("_key", F.xxhash64(F.lit(seed), F.col("attempt_id")))
    chosen = top_per_group(keyed, ["model"], ["_key", "attempt_id"], size, name="_r")
    return chosen.select("model", "attempt_id", "episode_id", "step_number", "reward")


# --- observations, prompts and run logs ------------------------------------

def _kept_once(g: Grading) -> DataFrame:
    """Kept steps, graded once and stored, for reports that read them several times."""
    return stored(g.kept.select("attempt_id", "episode_id", "task_id", "task_name", "difficulty", "step_number",
                                "submitted_at", "query", "exec_error", "exact_match", "reward", "done"), "kept")


def _task_text(g: Grading) -> DataFrame:
    return g.t.repair_tasks.select(
        "task_id", "schema_sql", F.col("seed_sql").alias("sample_data"), "broken_query", "objective")


def observations(g: Grading) -> DataFrame:
    kept = ep.with_previous_step(_kept_once(g), ["attempt_id", "query", "reward", "exec_error"])
    # Only a step with a later one has its result shown, so no other is rendered or moved.
    shown = kept.where("prev_attempt_id IS NOT NULL").select(
        F.col("prev_attempt_id").alias("attempt_id"), F.col("prev_exec_error").alias("exec_error"))
    feedback = render_feedback(shown, g.t.result_cells).toDF("prev_attempt_id", "prev_feedback")
    kept = kept.join(feedback, "prev_attempt_id", "left")
    kept = kept.join(_task_text(g), "task_id", "left")
    return kept.select(
        "attempt_id", "episode_id", "task_name", "difficulty", "schema_sql", "sample_data",
        "broken_query", "objective",
        F.col("prev_query").alias("last_query"),
        F.col("prev_feedback").alias("last_execution_result"),
        F.col("prev_reward").alias("last_reward"),
        F.col("prev_exec_error").alias("last_error"),
        (F.col("step_number") - 1).cast("int").alias("step_number"),
        F.lit(ep.MAX_STEPS).cast("int").alias("max_steps"))


def build_observations(spark: SparkSession, root: str) -> DataFrame:
    """What the agent saw before each kept step: the task and the previous step's feedback."""
    return observations(grading(spark, root))


def prompt_text() -> F.Column:
    """The prompt from observation columns; the last two sections only when non-empty."""
    def section(title: str, col: str, optional: bool = False):
        text = F.concat(F.lit(f"## {title}\n"), F.col(col))
        if optional:
            return F.when(F.length(F.col(col)) > 0, text)
        return text

    return F.concat_ws(
        "\n\n",
        section("Schema", "schema_sql"), section("Sample data", "sample_data"),
        section("Objective", "objective"), section("Broken query", "broken_query"),
        section("Previous attempt", "last_query", True),
        section("Result", "last_execution_result", True),
        F.lit(PROMPT_CLOSING))


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The prompt shown to the model before each kept step."""
    obs = observations(grading(spark, root))
    return obs.select("attempt_id", prompt_text().alias("prompt"))


def next_step_prompts(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Prompts for the next step of every unfinished episode; written to ``out_path`` if given."""
    g = grading(spark, root)
    kept = _kept_once(g)
    state = ep.episode_state(g.resolved, kept).where(~F.col("done"))
    last = (kept.join(state.select("episode_id", "step_number"), ["episode_id", "step_number"], "left_semi")
            .select("episode_id", "attempt_id", "query", "exec_error"))
    last = (last.join(render_feedback(last, g.t.result_cells), "attempt_id", "left")
            .select("episode_id", F.col("query").alias("last_query"),
                    F.col("feedback").alias("last_execution_result")))
    eps = (state.join(g.resolved.select("episode_id", "model", "task_id"), "episode_id")
                .join(last, "episode_id", "left")
                .join(_task_text(g), "task_id", "left"))
    out = eps.select("episode_id", "model", "task_name",
                     (F.col("step_number") + 1).cast("int").alias("next_step"),
                     prompt_text().alias("prompt"))
    out_path = out_path or scratch_path(spark, "next-prompts")
    out.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def run_log_lines(g: Grading, env: str) -> DataFrame:
    """START, STEP and END lines per episode with kept steps, plus one SUMMARY line."""
    kept = _kept_once(g)
    summary = ep.episode_summary(g.resolved, kept)
    kept = with_fixed(kept, "reward", "_r2", 2)
    steps = kept.select(
        "episode_id",
        (F.col("step_number") + 1).cast("int").alias("line_no"),
        F.col("step_number"), F.col("_r2"),
        F.concat(
            F.lit("[STEP] step="), F.col("step_number").cast("string"),
            F.lit(" action="), F.substring(F.regexp_replace("query", "\n", " "), 1, 120),
            F.lit(" reward="), F.col("_r2"),
            F.lit(" done="), F.lower(F.col("done").cast("string")),
            F.lit(" error="), F.when((F.col("exec_error").isNull()) | (F.col("exec_error") == ""),
                                     F.lit("null")).otherwise(F.col("exec_error")),
        ).alias("line"))
    reward_text = steps.groupBy("episode_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("step_number", "_r2"))),
                                 lambda x: x.getField("_r2")), ",").alias("_rewards"))
    summary = summary.join(reward_text, "episode_id", "inner").select(
        "episode_id", "task_name", "model", "success", "steps", "score", "_rewards")
    summary = with_fixed(stored(summary, "summary"), "score", "_s3", 3)
    start = summary.select(
        "episode_id", F.lit(1).alias("line_no"),
        F.concat(F.lit("[START] task="), F.col("task_name"), F.lit(f" env={env} model="),
                 F.col("model")).alias("line"))
    end = summary.select(
        "episode_id", (F.col("steps") + 2).cast("int").alias("line_no"),
        F.concat(F.lit("[END] success="), F.lower(F.col("success").cast("string")),
                 F.lit(" steps="), F.col("steps").cast("string"),
                 F.lit(" score="), F.col("_s3"), F.lit(" rewards="), F.col("_rewards"))
         .alias("line"))
    # Scores are whole thousandths, so their sum is exact in integers.
    totals = summary.agg(F.sum(F.round(F.col("score") * 1000).cast("bigint")).alias("_milli"),
                         F.count(F.lit(1)).alias("_n"))
    totals = totals.withColumn("_avg", F.when(F.col("_n") > 0,
                                              F.col("_milli") / (F.col("_n") * F.lit(1000.0)))
                                        .otherwise(F.lit(0.0)))
    totals = with_fixed(totals, "_avg", "_a3", 3)
    final = totals.select(
        F.lit(None).cast("bigint").alias("episode_id"), F.lit(1).alias("line_no"),
        F.concat(F.lit("[SUMMARY] average_score="), F.col("_a3"),
                 F.lit(" tasks="), F.col("_n").cast("string")).alias("line"))
    lines = start.unionByName(steps.select("episode_id", "line_no", "line")).unionByName(end)
    return lines.unionByName(final).select(
        "episode_id", F.col("line_no").cast("int").alias("line_no"), "line")


def export_run_log(spark: SparkSession, root: str, out_path: str | None = None,
                   env: str = "local") -> DataFrame:
    """Write the run log as a text folder (episodes in id order, SUMMARY last) and return its rows."""
    lines = run_log_lines(grading(spark, root), env)
    out_path = out_path or scratch_path(spark, "run-log")
    staged = f"{out_path.rstrip('/')}/rows"
    lines.write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    ordered = rows.orderBy(F.col("episode_id").isNull(), "episode_id", "line_no")
    ordered.select("line").write.mode("overwrite").text(f"{out_path.rstrip('/')}/text")
    return rows
