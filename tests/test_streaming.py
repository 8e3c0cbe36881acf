"""Streaming jobs over attempt files that arrive in several parts, with a restart in between."""

import datetime as dt
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gradeflow.plans import episodes, grading
from gradeflow.sources.schemas import schema_of
from gradeflow.sources.tables import read_table
from gradeflow.streaming.sessions import stream_user_sessions


def _parts(spark, root, table, arrival, parts):
    """Split a table by arrival order into ``parts`` chunks; each chunk repeats a few rows of the last."""
    ranked = read_table(spark, root, table).withColumn(
        "_part", F.ntile(parts).over(Window.orderBy(arrival)))
    chunks = []
    for i in range(1, parts + 1):
        chunk = ranked.where(F.col("_part") == i)
        if i > 1:
            repeats = ranked.where(F.col("_part") == i - 1).orderBy(F.desc(arrival)).limit(3)
            chunk = chunk.unionByName(repeats)
        chunks.append(chunk.drop("_part"))
    return chunks


def _write(chunk, source, i):
    chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(source, f"part-{i}"))


def _rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def _sessions_by_loop(events):
    out, last = [], {}
    for event_id, ts, user in sorted(set(events), key=lambda e: (e[1] is None, e[1])):
        if ts is None or user is None:
            continue
        if user in last and ts - last[user][2] < dt.timedelta(minutes=30):
            last[user][2], last[user][3] = ts, last[user][3] + 1
        else:
            last[user] = [user, ts, ts, 1]
            out.append(last[user])
    return sorted(map(tuple, out))


def test_sessions_close_and_survive_restart(spark, scratch):
    # Events made up for this test: gaps of just under, exactly and over 30 minutes.
    noon, rng = dt.datetime(2026, 3, 4, 12), random.Random(6)
    events, at = [], {1: noon, 2: noon, 3: noon}
    for i in range(240):
        user = rng.choice([1, 1, 1, 2, 3])
        at[user] += rng.choice([dt.timedelta(minutes=30), dt.timedelta(minutes=30, microseconds=-1),
                                dt.timedelta(minutes=4), dt.timedelta(hours=3), dt.timedelta(0)])
        events.append((i, at[user], user))
    events.sort(key=lambda e: e[1])
    source, out, ckpt = (os.path.join(scratch, name) for name in ("source", "out", "ckpt"))
    for part in range(4):
        rows = events[max(0, 60 * part - 3):60 * part + 60] + [(999, None, 1), (998, events[60 * part][1], None)]
        _write(spark.createDataFrame([(*r, "view", None, None) for r in rows], schema_of("events")), source, part)
        got = stream_user_sessions(spark, source + "/*", out, ckpt)
        assert sorted(map(tuple, got.collect())) == _sessions_by_loop(events[:60 * part + 60])
    # Only sessions that a later event could still extend are held in the state.
    held = spark.read.format("statestore").load(ckpt).select("value.max").collect()
    assert 0 < len(held) <= 3 and min(r[0] for r in held) > events[-1][1] - dt.timedelta(minutes=41)
