"""Jobs that write tables: reruns replace rather than duplicate, and stored state merges correctly."""

import datetime as dt
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.plans import episodes, jobs
from gradeflow.sources.schemas import schema_of
from gradeflow.sources.tables import SchemaMismatch, read_table, verify_schema
from gradeflow.streaming import state_store
from gradeflow.streaming.state_store import EpisodeStateStore


def test_ingest_rerun_of_a_day_replaces_it(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    out = os.path.join(scratch, "log")
    first = jobs.ingest_attempt_log(spark, root, out)
    n = first.count()
    assert first.select("attempt_id").distinct().count() == n
    day = first.groupBy("day").count().orderBy(F.desc("count")).first()["day"]
    again = jobs.ingest_attempt_log(spark, root, out, days=[day.isoformat()])
    assert again.count() == n and again.select("attempt_id").distinct().count() == n
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {
        "unknown_episode", "bad_seq"}


def test_snapshot_positions_follow_sort_order(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    snap = jobs.snapshot_payments(spark, root, os.path.join(scratch, "snap")).collect()
    ordered = sorted(snap, key=lambda r: (-r.amount, r.payment_id))
    assert [r.pos for r in ordered] == list(range(1, len(snap) + 1))


def _scored(spark, rows):
    return spark.createDataFrame(rows, "attempt_id bigint, episode_id bigint, seq int, "
                                       "submitted_at timestamp, query string, exact_match double, "
                                       "reward double")


def test_state_store_merges_late_rows_and_is_idempotent(spark, scratch):
    t = dt.datetime(2026, 1, 1)
    resolved = spark.createDataFrame([(1, "t1", "easy"), (2, "t2", "hard")],
                                     "episode_id bigint, task_name string, difficulty string")
    store = EpisodeStateStore(spark, os.path.join(scratch, "store"), resolved)
    day1 = _scored(spark, [(10, 1, 2, t, "b", 0.0, 0.5), (20, 2, 1, t, "x", 0.2, 0.999)])
    # A late attempt with a smaller seq arrives the next day and becomes step 1.
    day2 = _scored(spark, [(11, 1, 1, t, "a", 0.0, 0.2), (21, 2, 2, t, "y", 0.0, 0.2)])
    store.apply(day1, 0)
    store.apply(day2, 1)
    first = sorted(tuple(r) for r in store.state().collect())
    store.apply(day2, 1)
    assert sorted(tuple(r) for r in store.state().collect()) == first
    assert first == [(1, "t1", "easy", 2, 5, False, 0.5, "b"), (2, "t2", "hard", 1, 5, True, 0.999, "x")]


def test_state_store_reads_across_full_versions(spark, scratch, monkeypatch):
    monkeypatch.setattr(state_store, "SNAPSHOT_EVERY", 2)
    resolved = spark.createDataFrame([(i, f"t{i}", "easy") for i in range(4)],
                                     "episode_id bigint, task_name string, difficulty string")
    store, t = EpisodeStateStore(spark, os.path.join(scratch, "store"), resolved), dt.datetime(2026, 1, 1)
    for version, episode in enumerate([0, 1, 2, 3, 0]):
        store.apply(_scored(spark, [(version, episode, version, t, f"q{version}", 0.0, 0.1 * version)]), version)
        written = spark.read.parquet(f"{store.path}/state/v={version}").count()
        assert written == (1 if version % 2 else min(version + 1, 4))
    assert sorted((r.episode_id, r.step_number, r.current_query) for r in store.state().collect()) == [
        (0, 2, "q4"), (1, 1, "q1"), (2, 1, "q2"), (3, 1, "q3")]


def test_batches_merged_at_once_equal_batches_merged_in_turn(spark, scratch, monkeypatch):
    monkeypatch.setattr(state_store, "SNAPSHOT_EVERY", 3)
    t = dt.datetime(2026, 1, 1)
    resolved = spark.createDataFrame([(i, f"t{i}", "easy") for i in range(5)],
                                     "episode_id bigint, task_name string, difficulty string")
    # Later batches bring smaller seqs, more than five steps, exact matches and, last, an attempt sent before.
    batches = [[(10 * v + k, (v * k) % 5, 9 - v + k, t, f"q{v}{k}", float(v == 4 and k == 1), 0.1 * k) for k in range(7)]
               for v in range(8)] + [[(13, 3, 11, t, "q13", 0.0, 0.1 * 3)]]
    turns, once = (EpisodeStateStore(spark, os.path.join(scratch, name), resolved) for name in ("turns", "once"))
    for version, batch in enumerate(batches):
        turns.apply(_scored(spark, batch), version)
    for part in (range(0, 2), range(2, 9)):
        rows = [_scored(spark, batches[v]).withColumn("v", F.lit(v)) for v in part]
        once.apply_all(reduce(DataFrame.unionByName, rows), [*part])
    for kind in ("candidates", "state"):
        assert _rows(spark.read.parquet(f"{once.path}/{kind}")) == _rows(spark.read.parquet(f"{turns.path}/{kind}"))
    assert _rows(once.state()) == _rows(turns.state())


def _few_days(spark, data_dir, scratch):
    """The attempts logged on four busy days, with the tables they need; returns (root, days)."""
    source, root = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "tables")
    attempts = read_table(spark, source, "attempts").withColumn("_day", jobs.utc_day("logged_at"))
    days = sorted(r["_day"] for r in attempts.groupBy("_day").count().orderBy(F.desc("count"), "_day").take(4))
    attempts = attempts.where(F.col("_day").isin(days)).drop("_day")
    # Two unusable attempts, made up for this test: one without a request, one with a bad seq.
    one = attempts.orderBy("attempt_id").limit(1)
    no_request = one.withColumns({"attempt_id": F.expr("-1L"), "episode_id": F.expr("-1L")})
    bad_seq = one.withColumns({"attempt_id": F.expr("-2L"), "seq": F.lit(0)})
    attempts = attempts.unionByName(no_request).unionByName(bad_seq)
    attempts.write.parquet(f"{root}/attempts.parquet")
    (read_table(spark, source, "result_cells").join(attempts, "attempt_id", "left_semi")
     .write.parquet(f"{root}/result_cells.parquet"))
    for name in ("episodes", "repair_tasks", "golden_cells"):
        read_table(spark, source, name).write.parquet(f"{root}/{name}.parquet")
    return root, [d.isoformat() for d in days]


def _rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_daily_slices_add_up_to_one_full_run(spark, data_dir, scratch):
    root, (a, b, c, d) = _few_days(spark, data_dir, scratch)
    full, sliced = os.path.join(scratch, "full"), os.path.join(scratch, "sliced")
    want = jobs.grade_attempt_log(spark, root, full)
    for days in ([b], [a, c], [b, d]):
        got = jobs.grade_attempt_log(spark, root, sliced, days)
    assert want.count() and _rows(got) == _rows(want)
    for table in ("mismatches", "quarantine"):
        assert _rows(spark.read.parquet(f"{sliced}/{table}")) == _rows(spark.read.parquet(f"{full}/{table}"))


def test_state_merged_by_days_equals_state_of_the_whole_log(spark, data_dir, scratch):
    root, (a, b, c, d) = _few_days(spark, data_dir, scratch)
    store = os.path.join(scratch, "state")
    for days in ([a], [b, c], [b], [d]):
        got = jobs.upsert_episode_state(spark, root, store, days)
    seen = read_table(spark, root, "attempts").select("episode_id")
    assert _rows(got) == _rows(episodes.episode_state(spark, root).join(seen, "episode_id", "left_semi"))


def test_attempt_leaves_quarantine_once_its_request_arrives(spark, scratch):
    # Attempts and requests made up for this test.
    root, out, at = os.path.join(scratch, "tables"), os.path.join(scratch, "log"), dt.datetime(2026, 3, 4, 12)
    attempts = [(1, 10, 1, at, at, "m", "SELECT 1", None, None),
                (2, 11, 1, at + dt.timedelta(1), at, "m", None, None, None)]
    spark.createDataFrame(attempts, schema_of("attempts")).write.parquet(f"{root}/attempts.parquet")
    request = lambda i: spark.createDataFrame([(i, 1, at, "m", None, None)], schema_of("episodes"))
    request(11).write.parquet(f"{root}/episodes.parquet")
    ids = lambda table: sorted(r["attempt_id"] for r in spark.read.parquet(f"{out}/{table}").collect())
    jobs.ingest_attempt_log(spark, root, out)
    assert (ids("attempts"), ids("quarantine")) == ([2], [1])
    request(10).write.mode("append").parquet(f"{root}/episodes.parquet")
    jobs.ingest_attempt_log(spark, root, out, days=["2026-03-04"])
    assert (ids("attempts"), ids("quarantine")) == ([1, 2], [])


def test_one_differing_file_fails_the_load(spark, scratch):
    path = f"{scratch}/accounts.parquet"
    spark.sql("SELECT 1L AS account_id, 'Ida' AS name").write.parquet(path)
    verify_schema(spark, scratch, "accounts")
    spark.sql("SELECT 2L AS account_id, 'Bo' AS name, 3 AS extra").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        verify_schema(spark, scratch, "accounts")
    other = f"{scratch}/other"
    spark.sql("SELECT 1L AS account_id, 'Ida' AS name").write.parquet(f"{other}/accounts.parquet")
    spark.sql("SELECT 2 AS account_id, 'Bo' AS name").write.mode("append").parquet(f"{other}/accounts.parquet")
    with pytest.raises(SchemaMismatch):
        verify_schema(spark, other, "accounts")
