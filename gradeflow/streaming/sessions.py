"""Sessions of user events, closed as the events stream in.

Spark keeps one state entry for each open session and drops it once the
watermark has passed its end.  Closed sessions are appended to a Parquet table;
those still open are read from the query's state, so nothing waits for a later
event and a restart goes on with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.streaming.attempts import read_stream, run_available

SESSION_DDL = "user_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, events BIGINT"


def stream_user_sessions(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                         gap_minutes: int = 30, lateness: str = "10 minutes",
                         files_per_batch: int | None = 1) -> DataFrame:
    """Each user's sessions: a new one starts ``gap_minutes`` or more after the event before.

    Events may arrive out of order by ``lateness``; older ones are dropped.  Rows
    equal in every column count once, and rows without a time or user are left
    out.  Returns closed and open sessions after all files present have been read.
    """
    events = read_stream(spark, source_dir, "events", files_per_batch).where("user_id IS NOT NULL AND ts IS NOT NULL")
    events = events.withWatermark("ts", lateness)
    # Windows that touch are merged, so a window ends just before the gap is full.
    window = F.session_window("ts", f"{gap_minutes * 60_000_000 - 1} microseconds")
    sessions = (events.dropDuplicates(events.columns).groupBy(window, "user_id")
                .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                     F.count(F.lit(1)).alias("events"))
                .select("user_id", "session_start", "session_end", "events"))
    run_available(sessions.writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint)
    closed = spark.read.schema(SESSION_DDL).parquet(out_path)
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    # The state holds the aggregates in the order in which they are declared above.
    names = state.schema["value"].dataType.names[2:]
    return closed.union(state.select("key.user_id", *(F.col("value")[n] for n in names)))
