"""Reports on user events: what led to each event, bursts, and the way to a purchase.

Rows of ``events`` that are equal in every column are repeats and count once.
One user may hold a large share of all events, so no report gathers a user in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeflow.operators.slices import latest_unlike
from gradeflow.sources.tables import read_table

FUNNEL = ("signup", "view", "click", "purchase")


def previous_other_event(spark: SparkSession, root: str) -> DataFrame:
    """Each event with the user's latest earlier event of another type, however long ago.

    Of several at that moment, the highest ``event_id`` counts, then the lowest
    type.  Events without a user, time or type have none.
    """
    events = read_table(spark, root, "events").distinct().select("event_id", "user_id", "ts", "event_type")
    complete = F.expr("user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL")
    found = latest_unlike(events.where(complete), "user_id", "ts", "event_type",
                          [F.col("row.event_id"), F.desc("row.event_type")])
    previous = {"event_id": "previous_event_id", "ts": "previous_ts", "event_type": "previous_type"}
    found = found.select(*events.columns, *(F.col(f"previous.{c}").alias(name) for c, name in previous.items()))
    rest = events.where(~complete).withColumns({name: F.lit(None).cast(events.schema[c].dataType)
                                                for c, name in previous.items()})
    return found.unionByName(rest)


def past_hour_activity(spark: SparkSession, root: str) -> DataFrame:
    """For each event, the user's events and errors in the hour up to it, both ends included.

    Each event counts in its own clock hour and is carried into the next one, so
    a window holds two hours of one user and never the whole user.
    """
    events = (read_table(spark, root, "events").distinct().where("user_id IS NOT NULL AND ts IS NOT NULL")
              .select("event_id", "user_id", "ts", F.expr("int(event_type <=> 'error')").alias("error"),
                      F.unix_micros("ts").alias("at")))
    hour = 3_600_000_000
    placed = (events.withColumn("own", F.expr(f"at - pmod(at, {hour}L)"))
              .withColumn("hour", F.explode(F.array("own", F.expr(f"own + {hour}L")))))
    hour_before = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(-hour, 0)
    return (placed.withColumns({"n_events": F.count(F.lit(1)).over(hour_before),
                                "n_errors": F.sum("error").over(hour_before)})
            .where("hour = own").select("event_id", "user_id", "ts", "n_events", "n_errors"))


def user_funnel(spark: SparkSession, root: str, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """How far each user got through ``steps`` in this order, and when each was first reached.

    A step is reached at the user's earliest event of its type that is later
    than the step before.  Per step, events meet one row for each user and are
    added up before the shuffle.
    """
    events = read_table(spark, root, "events").select("user_id", "ts", "event_type").where(
        "user_id IS NOT NULL AND ts IS NOT NULL")
    reached, before = [], None
    for number, kind in enumerate(steps, 1):
        own = events.where(F.col("event_type") == kind)
        if before is not None:
            own = own.join(before.select("user_id", F.col("reached_at").alias("since")), "user_id").where("ts > since")
        before = own.groupBy("user_id").agg(F.min("ts").alias("reached_at"))
        reached.append(before.select("user_id", F.lit(number).alias("step"), F.lit(kind).alias("event_type"),
                                     "reached_at"))
    out = reached[0]
    for step in reached[1:]:
        out = out.unionByName(step)
    return out
