"""Running submitted SQL over full-size tables and grading it against reference analyses.

Spark SQL can only be planned on the driver, so each distinct submitted text
is planned there and executed as its own distributed job; results never pass
through the driver.  A text must parse by itself and wrapped as a subquery, so
commands (DDL, DML, several statements) fail to parse instead of running.  Every output column is
computed before a run counts as executed (a count alone would prune columns
and hide their errors).  Several texts run at once, so that cores which one
leaves idle serve the others.  A run is cancelled by job tag after its time
limit, of which it uses up only its share while others run beside it.

A result's row order is the order the query produced: the output is tagged
with its partition id and row index, checkpointed, and shifted by
per-partition counts, which equals a global row number without moving rows to
one partition.  Results are then stored as cells and graded with the same
operators as the attempt log.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradeflow.operators import compare
from gradeflow.operators.scoring import score
from gradeflow.plans import business, hierarchy
from gradeflow.sources.schemas import BUSINESS_DDL, GRADING_DDL
from gradeflow.sources.tables import read_table, table_path
from gradeflow.session import checkpoint_dir

# Outcome of running one text.
OK, PARSE_ERROR, ANALYSIS_ERROR, EXECUTION_ERROR, TIMEOUT = (
    "ok", "parse_error", "analysis_error", "execution_error", "timeout")
TEXTS_AT_ONCE = 4


def table_session(spark: SparkSession, root: str, names: list[str]) -> SparkSession:
    """A new session whose temp views are the named tables; other sessions do not see them."""
    isolated = spark.newSession()
    isolated.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    # Spark first looks up each row's group in a small map, in vain once there are more groups than it holds.
    isolated.conf.set("spark.sql.codegen.aggregate.map.twolevel.enabled", "false")
    for name in names:
        read_table(isolated, root, name).createOrReplaceTempView(name)
    return isolated


def as_query(text: str) -> str:
    """Wrap a submitted text so only a single query (CTEs and ORDER BY included) can run."""
    body = text.strip()
    while body.endswith(";"):
        body = body[:-1].rstrip()
    return f"SELECT * FROM (\n{body}\n)"


def positioned(df: DataFrame) -> DataFrame:
    """Add ``pos`` (1..n) following the order in which ``df`` produces its rows."""
    checkpoint_dir(df.sparkSession)
    # Columns go by place, since a result may repeat a name.
    places = [f"c{i}" for i in range(len(df.columns))]
    tagged = (df.toDF(*places).withColumn("_part", F.spark_partition_id())
                .withColumn("_row", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.min("_row").alias("_first"),
                                        F.count(F.lit(1)).alias("_n"))
    # One row per output partition: a bounded window gives each partition's offset.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    out = tagged.join(offsets, "_part")
    pos = (F.col("_row") - F.col("_first") + F.col("_offset") + 1).cast("bigint")
    return out.select(pos.alias("pos"), *places).toDF("pos", *df.columns)


def _end_at_limit(done: threading.Event, expired: threading.Event, running: set[str], timeout_s: float,
                  cancel: Callable[[], None]) -> None:
    """Cancel a run that isn't done after ``timeout_s`` seconds, shared evenly among the ``running`` ones."""
    used, last = 0.0, time.monotonic()
    while not done.wait(min(1.0, timeout_s)):
        now = time.monotonic()
        used, last = used + (now - last) / max(len(running), 1), now
        if used >= timeout_s:
            # Again each second, since a query may be between two of its jobs.
            expired.set()
            cancel()


def _plan(session: SparkSession, text: str) -> tuple[DataFrame | None, str, str | None]:
    """Parse and analyse ``text`` without running it: (query, outcome, error message)."""
    if not text or not text.strip():
        return None, PARSE_ERROR, "empty query"
    try:
        # The text must be a query by itself: a bracket could close the one around it.
        session.sql("EXPLAIN " + text.strip().rstrip("; \t\r\n"))
        df = session.sql(as_query(text))
    except PySparkException as exc:
        kind = PARSE_ERROR if isinstance(exc, ParseException) else ANALYSIS_ERROR
        return None, kind, error_text(exc)
    return df, OK, None


def _execute(df: DataFrame, timeout_s: float, running: set[str]) -> tuple[DataFrame | None, str, str | None]:
    """Run a planned query: (positioned result, outcome, error message).

    Calls that run at the same time pass one ``running`` set, which holds their job tags.
    """
    tag = f"run-{uuid.uuid4().hex}"
    context = df.sparkSession.sparkContext
    done, expired = threading.Event(), threading.Event()
    # A session's own tags don't reach the jobs of a checkpoint; the context's do.
    limit = threading.Thread(target=_end_at_limit, daemon=True, args=(
        done, expired, running, timeout_s, lambda: context.cancelJobsWithTag(tag)))
    context.addJobTag(tag)
    running.add(tag)
    limit.start()
    try:
        result = positioned(df)
    except Exception as exc:
        if expired.is_set():
            return None, TIMEOUT, f"cancelled after {timeout_s:g} seconds"
        return None, EXECUTION_ERROR, error_text(exc)
    finally:
        done.set()
        running.discard(tag)
        context.removeJobTag(tag)
    return result, OK, None


def run_query(session: SparkSession, text: str, timeout_s: float = 120.0
              ) -> tuple[DataFrame | None, str, str | None]:
    """Run ``text`` in ``session``: (positioned result, outcome, error message)."""
    df, status, error = _plan(session, text)
    return (None, status, error) if df is None else _execute(df, timeout_s, set())


def error_text(exc: Exception) -> str:
    """The whole message of the underlying error (the JVM cause when there is one)."""
    java = getattr(exc, "java_exception", None)
    text = str(java.toString()) if java is not None else str(exc)
    while java is not None and java.getCause() is not None:
        java = java.getCause()
        text = str(java.toString())
    return text.strip() or type(exc).__name__


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def to_cells(positioned_rows: DataFrame, key: str, key_value: int) -> DataFrame:
    """Long cell form of a positioned result: one row per (pos, column)."""
    cells = []
    for idx, field in enumerate(positioned_rows.schema.fields[1:], start=1):
        c = F.col(f"c{idx}")
        if isinstance(field.dataType, _INTEGRAL):
            kind, f64, i64, txt = "int", None, c.cast("bigint"), None
        elif isinstance(field.dataType, _FRACTIONAL):
            kind, f64, i64, txt = "float", c.cast("double"), None, None
        else:
            kind, f64, i64, txt = "text", None, None, c.cast("string")
        cells.append(F.struct(
            F.lit(idx).alias("col_idx"), F.lit(field.name).alias("col_name"),
            F.when(c.isNull(), F.lit("null")).otherwise(F.lit(kind)).alias("kind"),
            (f64 if f64 is not None else F.lit(None).cast("double")).alias("f64"),
            (i64 if i64 is not None else F.lit(None).cast("bigint")).alias("i64"),
            (txt if txt is not None else F.lit(None).cast("string")).alias("txt")))
    placed = positioned_rows.toDF("pos", *(f"c{i}" for i in range(1, len(positioned_rows.columns))))
    exploded = placed.select("pos", F.explode(F.array(*cells)).alias("c"))
    return exploded.select(F.lit(key_value).cast("bigint").alias(key), "pos", "c.*")


# Texts handed in to be run, each naming the analysis that it tries to answer.
SUBMITTED_DDL = "candidate_id BIGINT, analysis STRING, sql_text STRING"
REFERENCES = {
    "segment_listing": business.segment_listing_engineering,
    "entity_totals": business.entity_totals_above,
    "top_product_per_region": business.top_product_per_region,
    "hierarchy_depth": hierarchy.hierarchy_depth,
    "category_revenue": business.category_revenue,
    "monthly_revenue": business.monthly_revenue,
}


def _submitted(spark: SparkSession, root: str) -> DataFrame:
    """Submitted texts with ``text_id``, the lowest ``candidate_id`` that hands in the same text."""
    rows = spark.read.schema(SUBMITTED_DDL).parquet(table_path(root, "submitted_queries"))
    rows = rows.withColumn("sql_text", F.coalesce("sql_text", F.lit("")))
    return rows.join(rows.groupBy("sql_text").agg(F.min("candidate_id").alias("text_id")), "sql_text")


def _at_once(session: SparkSession, function: Callable, items: Iterable) -> list:
    """``function`` of each item, in order, ``TEXTS_AT_ONCE`` at a time."""
    with ThreadPoolExecutor(TEXTS_AT_ONCE) as pool:
        # Wrapped for each item, since calls with the same wrapper would share their job tags.
        calls = [pool.submit(inheritable_thread_target(session)(function), item) for item in items]
        return [call.result() for call in calls]


def _run_each(session: SparkSession, texts: DataFrame, timeout_s: float) -> dict[int, tuple]:
    """Run each distinct text once, as a distributed job of its own: text id -> outcome as of ``run_query``.

    Spark may serve the jobs of other texts first, so a text that reached its
    limit beside others is run again alone before it counts as timed out.
    """
    distinct = texts.select("text_id", "sql_text").distinct().orderBy("text_id").collect()
    # Planned in order before any runs: error messages hold column numbers, which Spark hands out as it plans.
    outcomes = {r["text_id"]: _plan(session, r["sql_text"]) for r in distinct}
    planned = {i: df for i, (df, _, _) in outcomes.items() if df is not None}
    checkpoint_dir(session)
    running: set[str] = set()
    outcomes.update(zip(planned, _at_once(session, lambda df: _execute(df, timeout_s, running), planned.values())))
    if len(planned) > 1:
        for i, df in planned.items():
            if outcomes[i][1] == TIMEOUT:
                outcomes[i] = _execute(df, timeout_s, set())
    return outcomes


def run_submitted_queries(spark: SparkSession, root: str, timeout_s: float = 120.0) -> DataFrame:
    """Outcome of every submitted text: status, error message, and the rows and columns it returned."""
    texts = _submitted(spark, root)
    session = table_session(spark, root, list(BUSINESS_DDL) + list(GRADING_DDL))
    outcomes = _run_each(session, texts, timeout_s)
    counts = _at_once(session, lambda outcome: None if outcome[0] is None else outcome[0].count(), outcomes.values())
    rows = [(i, status, error, n_rows, None if result is None else len(result.columns) - 1)
            for (i, (result, status, error)), n_rows in zip(outcomes.items(), counts)]
    runs = spark.createDataFrame(
        rows, "text_id bigint, status string, error string, n_rows bigint, n_columns int")
    return texts.join(runs, "text_id").select("candidate_id", "status", "error", "n_rows", "n_columns")


def grade_submitted_queries(spark: SparkSession, root: str, timeout_s: float = 120.0) -> DataFrame:
    """Score every submitted text against the analysis it names.

    References and results are stored as cells, and the grader of logged
    attempts compares them.  Texts that name no known analysis are left out.
    """
    texts = _submitted(spark, root).where(F.col("analysis").isin(list(REFERENCES)))
    task_no = {name: i for i, name in enumerate(REFERENCES)}
    golden = []
    for name, query in REFERENCES.items():
        reference = query(spark, root)
        if "pos" in reference.columns:
            reference = reference.orderBy("pos").drop("pos")
        golden.append(to_cells(positioned(reference), "task_id", task_no[name]))
    golden = reduce(DataFrame.unionByName, golden)
    outcomes = _run_each(table_session(spark, root, list(BUSINESS_DDL)), texts, timeout_s)
    none = spark.createDataFrame([], "text_id bigint, pos bigint, col_idx int, col_name string, "
                                     "kind string, f64 double, i64 bigint, txt string")
    cells = reduce(DataFrame.unionByName, [to_cells(result, "text_id", i) for i, (result, _, _)
                                           in outcomes.items() if result is not None], none)
    runs = spark.createDataFrame([(i, status, error) for i, (_, status, error) in outcomes.items()],
                                 "text_id bigint, status string, error string")
    # One grading for each pair of text and analysis, however often it was handed in.
    pairs = texts.groupBy("text_id", "analysis").agg(F.min("candidate_id").alias("attempt_id"))
    numbers = F.create_map(*(F.lit(x) for item in task_no.items() for x in item))
    runs = runs.join(pairs, "text_id").withColumn("task_id", numbers[F.col("analysis")].cast("bigint"))
    executed = runs.where(F.col("status") == OK)
    actual = cells.join(executed.select("text_id", "attempt_id"), "text_id").drop("text_id")
    counts = compare.row_counts(executed, actual, golden)
    _, verdicts = compare.compare_results(counts, actual, golden)
    graded = (runs.join(counts.select("attempt_id", "same_count"), "attempt_id", "left")
                  .join(verdicts, "attempt_id", "left")
                  .withColumns({"syntax_ok": F.col("status") != PARSE_ERROR,
                                "executes": F.col("status") == OK}))
    scores = score(graded).select(
        "text_id", "analysis", "status", "error", "syntax_valid", F.col("executes_credit").alias("executes"),
        "row_count_correct", "exact_match", "reward")
    return texts.select("candidate_id", "text_id", "analysis").join(scores, ["text_id", "analysis"]).drop("text_id")
