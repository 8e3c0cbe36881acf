"""Whole jobs that write tables: ingest of the attempt log, grading, snapshots, prompts.

Outputs are Parquet folders.  Day-partitioned tables are written with dynamic
partition overwrite, so rerunning a day replaces exactly that day's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.operators.compare import compare_results, mismatched_cells
from gradeflow.operators.episodes import resolve_tasks
from gradeflow.operators.ordering import number_rows
from gradeflow.plans.grading import Grading
from gradeflow.sources.schemas import column_names
from gradeflow.session import scratch_path, stored
from gradeflow.sources.tables import Tables
from gradeflow.streaming.state_store import CANDIDATE_COLUMNS, EpisodeStateStore

ATTEMPT_COLUMNS = column_names("attempts")


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def on_days(day: F.Column, days: list[str]) -> F.Column:
    return day.isin([dt.date.fromisoformat(d) for d in days])


def split_attempts(attempts: DataFrame, episodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct attempts split into usable rows and quarantined rows with a reason.

    A row is quarantined as 'unknown_episode' when its episode has no request
    row, else as 'bad_seq' when its seq is below 1.
    """
    distinct = attempts.distinct()
    known = episodes.select("episode_id").distinct().withColumn("_known", F.lit(True))
    marked = distinct.join(known, "episode_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_episode"))
               .when(F.col("seq") < 1, F.lit("bad_seq")))
    # Both parts are read from one copy, so that repeats are dropped once.
    marked = stored(marked.withColumns({"reason": reason, "day": utc_day("submitted_at")}), "marked")
    clean = marked.where(F.col("reason").isNull()).select(*ATTEMPT_COLUMNS, "day")
    quarantine = marked.where(F.col("reason").isNotNull()).select(*ATTEMPT_COLUMNS, "reason", "day")
    return clean, quarantine


def ingest_attempt_log(spark: SparkSession, root: str, out_path: str | None = None,
                       days: list[str] | None = None) -> DataFrame:
    """Write the clean attempt table partitioned by submission day, plus a quarantine table.

    With ``days`` (ISO dates), only attempts submitted on those days are
    (re)written; each written day is replaced as a whole in both tables, so an
    attempt whose request arrived since moves out of quarantine.  Returns the
    clean table as read back.
    """
    t = Tables(spark, root)
    attempts = t.attempts
    if days:
        attempts = attempts.where(on_days(utc_day("submitted_at"), days))
    clean, quarantine = split_attempts(attempts, t.episodes)
    rewritten = attempts.select(utc_day("submitted_at").alias("day")).distinct()
    replaced = {r["day"] for r in rewritten.collect()} | {dt.date.fromisoformat(d) for d in days or []}
    base = (out_path or scratch_path(spark, "attempt-log")).rstrip("/")
    write_days(quarantine, f"{base}/quarantine", replaced)
    return write_days(clean, f"{base}/attempts", replaced).select(*ATTEMPT_COLUMNS, "day")


def write_days(df: DataFrame, path: str, replaced: set[dt.date]) -> DataFrame:
    """Write ``df`` partitioned by ``day`` and return the whole table.

    Days in ``replaced`` for which ``df`` has no rows end up empty.
    """
    spark, schema = df.sparkSession, df.schema
    df = stored(df, "days")
    # Large days are split over several tasks, small ones share a task.
    (df.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("day").parquet(path))
    # A dynamic overwrite leaves days alone for which it has no rows.
    written = {r["day"] for r in df.select("day").distinct().collect()}
    table = spark.read.schema(schema)
    held = {r["day"] for r in table.parquet(path).select("day").distinct().collect()}
    empty = spark.createDataFrame([], schema).drop("day")
    for day in sorted((held & replaced) - written):
        empty.write.mode("overwrite").parquet(f"{path}/day={day.isoformat()}")
    return table.parquet(path)


GRADED_COLUMNS = ["attempt_id", "episode_id", "task_id", "model", "step_number", "query",
                  "syntax_valid", "executes", "row_count_correct", "exact_match", "reward",
                  "values_match", "done"]


def grade_attempt_log(spark: SparkSession, root: str, out_path: str | None = None,
                      days: list[str] | None = None) -> DataFrame:
    """Grade the attempt log and write scored steps, mismatch detail and quarantine.

    Attempts with an unknown episode or a seq below 1 are not graded; they go
    to ``quarantine`` with a reason.  ``steps`` holds one row per kept step;
    ``mismatches`` every failing cell of right-count attempts.

    With ``days`` (ISO dates), only attempts logged on those days are taken as
    new.  A late attempt can change which steps its episode keeps, so ``steps``
    and ``mismatches`` are partitioned by the day of the episode's request, and
    every request day that the new attempts touch is graded again as a whole.
    Slices in any order, repeated or not, thus add up to one full run.
    """
    t = Tables(spark, root)
    clean, quarantine = split_attempts(t.attempts, t.episodes)
    quarantine = quarantine.withColumn("day", utc_day("logged_at"))
    requests = t.episodes.select("episode_id", utc_day("requested_at").alias("day")).dropDuplicates(["episode_id"])
    logged = t.attempts.select("episode_id", utc_day("logged_at").alias("logged_day"))
    if days:
        logged = logged.where(on_days(F.col("logged_day"), days))
        quarantine = quarantine.where(on_days(F.col("day"), days))
    touched = {r["day"] for r in requests.join(logged, "episode_id", "left_semi").select("day").distinct().collect()}
    if days:
        requests = requests.where(F.col("day").isin(list(touched)))
        clean = clean.join(requests, "episode_id", "left_semi")
    g = Grading(Tables(spark, root, overrides={"attempts": clean.drop("day")}), scoped_cells=bool(days))
    g.judged = stored(g.judged, "judged")  # Read for the steps and for the mismatches.
    steps = g.kept.select(*[F.col("executes_credit").alias("executes") if c == "executes"
                            else F.col(c) for c in GRADED_COLUMNS])
    # Only a result that doesn't match has failing cells, so no other is paired with the expected one.
    wrong = g.judged.where("same_count AND NOT values_match")
    pairs, _ = compare_results(wrong, g.cells, t.golden_cells)
    request_days = clean.select("attempt_id", "episode_id").join(requests, "episode_id").select("attempt_id", "day")
    base = (out_path or scratch_path(spark, "graded")).rstrip("/")
    write_days(mismatched_cells(pairs).join(request_days, "attempt_id"), f"{base}/mismatches", touched)
    logged_days = {r["logged_day"] for r in logged.select("logged_day").distinct().collect()}
    write_days(quarantine, f"{base}/quarantine", logged_days)
    return write_days(steps.join(requests, "episode_id"), f"{base}/steps", touched).select(*GRADED_COLUMNS)


def snapshot_result(df: DataFrame, order: list, out_path: str, key: str) -> DataFrame:
    """Write ``df`` with its row order as a ``pos`` column (1..n) and read it back."""
    positioned = number_rows(df, order + [F.col(key).asc()])
    positioned.write.mode("overwrite").parquet(out_path)
    return df.sparkSession.read.parquet(out_path)


def snapshot_payments(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Every payment by amount descending, then payment_id, with its position, as a written table."""
    p = Tables(spark, root).payments.select("payment_id", "amount")
    path = out_path or scratch_path(spark, "payments-snapshot")
    snap = snapshot_result(p, [F.col("amount").desc()], path, "payment_id")
    return snap.select("payment_id", "pos", "amount")


def upsert_episode_state(spark: SparkSession, root: str, out_path: str | None = None,
                         days: list[str] | None = None) -> DataFrame:
    """Merge attempts into the stored episode-state table, one UTC day of logging at a time.

    With ``days`` (ISO dates), only attempts logged on those days are scored
    and merged; otherwise every day of the log is, in order.  Each day becomes a
    version of its own, which recomputes only the episodes in that day's batch;
    all days are merged in one job (see ``EpisodeStateStore``), and merging a
    day again changes nothing.  Returns the state after the last day.
    """
    t = Tables(spark, root)
    resolved = resolve_tasks(t.episodes, t.repair_tasks).checkpoint(eager=True)
    attempts = t.attempts
    if days:
        attempts = attempts.where(on_days(utc_day("logged_at"), days))
    g = Grading(Tables(spark, root, overrides={"attempts": attempts}), resolved=resolved, scoped_cells=bool(days))
    scored = g.scored.select(utc_day("logged_at").alias("_day"), *CANDIDATE_COLUMNS)
    scored = stored(scored.where("_day IS NOT NULL"), "scored")
    batches = [r["_day"] for r in scored.select("_day").distinct().orderBy("_day").collect()]
    store = EpisodeStateStore(spark, out_path or scratch_path(spark, "episode-state"), resolved)
    if batches:
        latest = store.latest()
        start = 0 if latest is None else latest + 1
        version = (F.array_position(F.lit(batches), F.col("_day")) + (start - 1)).cast("int")
        store.apply_all(scored.withColumn("v", version), [*range(start, start + len(batches))])
    return store.state()
