"""The grading pipeline over the attempt log, and the queries that read its stages.

``Grading`` wires the stages once per job: resolve each request's task, clean
each reply, count and compare result rows, score, and trim episodes.  Each
public function below takes (spark, root) - the folder holding the tables -
and returns one report as a DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.functions.text import clean_query, first_line, syntax_valid
from gradeflow.operators import compare, episodes as ep
from gradeflow.operators.alignment import diff_rows
from gradeflow.operators.consensus import top_results
from gradeflow.operators.membership import likely_among
from gradeflow.operators.ordering import top_per_group
from gradeflow.operators.render import render_results as render_feedback
from gradeflow.operators.scoring import score
from gradeflow.session import stored
from gradeflow.sources.tables import Tables


class Grading:
    """Lazily built stages of the grading job for one folder of tables."""

    def __init__(self, tables: Tables, resolved: DataFrame | None = None,
                 scoped_cells: bool = False):
        """``resolved`` reuses a task resolution computed once (for repeated batches);
        ``scoped_cells`` leaves out most result cells of attempts that aren't in scope."""
        self.t = tables
        self._resolved = resolved
        self._scoped_cells = scoped_cells

    @cached_property
    def attempts(self) -> DataFrame:
        """Distinct attempts (exact copies share attempt_id) with the cleaned query."""
        return self.t.attempts.dropDuplicates(["attempt_id"]).withColumns({
            "query": clean_query(F.col("reply")),
            "model_failed": F.col("reply").isNull(),
        })

    @cached_property
    def resolved(self) -> DataFrame:
        if self._resolved is not None:
            return self._resolved
        return ep.resolve_tasks(self.t.episodes, self.t.repair_tasks)

    @cached_property
    def cells(self) -> DataFrame:
        if not self._scoped_cells:
            return self.t.result_cells
        # Whatever reads cells joins them with their attempts, so a few cells too many do no harm.
        ids = self.t.attempts.where("exec_error IS NULL").select("attempt_id")
        return likely_among(self.t.result_cells, "attempt_id", ids)

    @cached_property
    def with_task(self) -> DataFrame:
        """Distinct attempts whose episode resolves to a task."""
        tasks = self.resolved.select("episode_id", "task_id", "task_name", "difficulty")
        return self.attempts.join(tasks, "episode_id", "inner")

    @cached_property
    def executed(self) -> DataFrame:
        return self.with_task.where(F.col("exec_error").isNull())

    @cached_property
    def counts(self) -> DataFrame:
        return compare.row_counts(self.executed, self.cells, self.t.golden_cells)

    @cached_property
    def judged(self) -> DataFrame:
        """Sizes and verdict of every executed attempt."""
        return compare.judge(self.executed, self.cells, self.t.golden_cells)

    @cached_property
    def comparison(self) -> tuple[DataFrame, DataFrame]:
        return compare.compare_results(self.counts, self.cells, self.t.golden_cells)

    @cached_property
    def scored(self) -> DataFrame:
        """One row per attempt with a task: flags, components and reward."""
        flags = self.with_task.withColumns({
            "syntax_ok": syntax_valid(F.col("query"), F.col("exec_error")),
            "executes": F.col("exec_error").isNull(),
        })
        joined = flags.join(self.judged.drop("task_id"), "attempt_id", "left")
        joined = joined.withColumn("values_match", F.coalesce(F.col("values_match"), F.lit(False)))
        return score(joined)

    @cached_property
    def kept(self) -> DataFrame:
        return ep.trim_episodes(self.scored)


def grading(spark: SparkSession, root: str) -> Grading:
    return Grading(Tables(spark, root))


# --- attempt-level reports -------------------------------------------------

def clean_completions(spark: SparkSession, root: str) -> DataFrame:
    """The SQL each reply submits once code fences are removed; 'SELECT 1' for a failed call."""
    return grading(spark, root).attempts.select("attempt_id", "query", "model_failed")


def classify_errors(spark: SparkSession, root: str) -> DataFrame:
    """Whether each attempt's query is syntactically valid (by its error text) and whether it ran."""
    a = grading(spark, root).attempts
    return a.select("attempt_id",
                    syntax_valid(F.col("query"), F.col("exec_error")).alias("syntax_valid"),
                    F.col("exec_error").isNull().alias("executes"))


def assign_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Each request's task, by explicit name, seed or per-session rotation."""
    t = Tables(spark, root)
    return ep.assign_tasks(t.episodes, t.repair_tasks)


def compare_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows returned versus rows expected, for every executed attempt with a task."""
    return grading(spark, root).counts


def align_results(spark: SparkSession, root: str) -> DataFrame:
    """Result rows paired with expected rows by position, with their column-name sets."""
    g = grading(spark, root)
    return compare.align_results(g.executed, g.t.result_cells, g.t.golden_cells)


def diff_result_rows(spark: SparkSession, root: str) -> DataFrame:
    """For every executed attempt, the expected rows it lacks and the result rows it has too many."""
    g = grading(spark, root)
    # Read several times below, so every attempt is judged once and its verdict stored.
    judged = stored(g.judged, "judged")
    return diff_rows(judged.drop("values_match"), judged.select("attempt_id", "values_match"),
                     g.t.result_cells, g.t.golden_cells)


def compare_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every failing cell of executed attempts with the right row count."""
    pairs, _ = grading(spark, root).comparison
    return compare.mismatched_cells(pairs)


def match_results(spark: SparkSession, root: str) -> DataFrame:
    """One order-sensitive verdict per executed attempt."""
    return grading(spark, root).judged.select("attempt_id", "values_match")


def first_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """For right-count, wrong-value attempts: the first failing cell by (pos, column name)."""
    pairs, _ = grading(spark, root).comparison
    bad = compare.mismatched_cells(pairs)
    first = top_per_group(bad, ["attempt_id"], ["pos", "column_name"], 1, name="_r")
    return first.select("attempt_id", "pos", "column_name", "actual", "expected")


def score_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Four-part partial credit and clamped reward per attempt."""
    s = grading(spark, root).scored
    return s.select("attempt_id", "syntax_valid", F.col("executes_credit").alias("executes"),
                    "row_count_correct", "exact_match", "reward")


def trim_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Steps each episode accepts: numbered, stopped at the first exact match or step five."""
    return grading(spark, root).kept.select("attempt_id", "episode_id", "step_number",
                                            "reward", "done")


def row_count_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per task: how often executed attempts return too few, the right number or too many rows."""
    c = grading(spark, root).counts
    ratio = F.when(F.col("n_expected") != 0, F.col("n_actual") / F.col("n_expected"))
    return c.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("executed"),
        F.count_if(F.col("n_actual") < F.col("n_expected")).alias("too_few"),
        F.count_if(F.col("n_actual") == F.col("n_expected")).alias("exact_count"),
        F.count_if(F.col("n_actual") > F.col("n_expected")).alias("too_many"),
        F.avg(ratio).alias("mean_ratio"))


def audit_expected_results(spark: SparkSession, root: str) -> DataFrame:
    """Per task: the result most attempts agree on, to find tasks whose expected result may be wrong."""
    g = grading(spark, root)
    verdicts = g.judged.select("attempt_id", "values_match")
    attempts = g.executed.select("attempt_id", "task_id", "model").join(verdicts, "attempt_id")
    return top_results(attempts, g.t.result_cells)


def render_results(spark: SparkSession, root: str) -> DataFrame:
    """Feedback text per attempt: its captured rows, or its error."""
    t = Tables(spark, root)
    return render_feedback(t.attempts, t.result_cells)


def top_error_messages(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent first lines of execution errors per model."""
    a = grading(spark, root).attempts.where(F.col("exec_error").isNotNull())
    counted = (a.groupBy("model", first_line(F.col("exec_error")).alias("message"))
                .agg(F.count(F.lit(1)).alias("attempts")))
    top = top_per_group(counted, ["model"], [F.col("attempts").desc(), F.col("message").asc()], 10)
    return top.select("model", "rank", "message", "attempts")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per model and submission day: attempts, those logged over an hour late, longest delay."""
    a = grading(spark, root).attempts
    delay = (F.unix_micros("logged_at") - F.unix_micros("submitted_at")) / F.lit(1e6)
    day = F.date_from_unix_date(F.floor(F.unix_micros("submitted_at") / F.lit(86_400_000_000))
                                .cast("int"))
    return (a.withColumns({"day": day, "delay": delay})
             .groupBy("model", "day").agg(
                 F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.col("delay") > 3600).alias("late"),
                 F.max("delay").alias("max_delay_seconds")))
