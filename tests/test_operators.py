"""Operators on small built rows, checked against brute force or exact expectations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gradeflow.operators import episodes as ep
from gradeflow.operators import hierarchy as h
from gradeflow.operators.ordering import number_rows
from gradeflow.operators.sketches import frequent_items
from gradeflow.plans import primitives


def test_number_rows_matches_brute_force_with_a_hot_group(spark):
    random.seed(3)
    # One group holds about a third of the rows, with ties in the sort value.
    rows = [(i, "hot" if i % 3 == 0 else f"g{i % 11}", random.randint(0, 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, g string, v int")
    got = {r.id: r.pos for r in number_rows(df, [F.col("v").desc(), "id"], by=["g"]).collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))
        expected.update({r[0]: k + 1 for k, r in enumerate(members)})
    assert got == expected
    glob = {r.id: r.pos for r in number_rows(df, [F.col("v").asc(), "id"]).collect()}
    assert glob == {r[0]: k + 1 for k, r in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}


def _forest(spark):
    # Roots 1 and 10; 20 -> 21 -> missing 99; 30 <-> 31 loop with 32 under it; 40 self-loop.
    rows = [(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (10, None), (11, 10),
            (20, 21), (21, 99), (30, 31), (31, 30), (32, 31), (40, 40)]
    return spark.createDataFrame(rows, "id bigint, parent bigint").withColumn(
        "salary", F.col("id").cast("double"))


def test_hierarchy_depth_chain_and_anomalies(spark):
    nodes = _forest(spark)
    d = h.depths(nodes, with_chain=True)
    got = {r.id: (r.depth, r.root_id, list(r.chain)) for r in d.collect()}
    assert got == {1: (0, 1, []), 2: (1, 1, [1]), 3: (1, 1, [1]), 4: (2, 1, [2, 1]),
                   5: (3, 1, [4, 2, 1]), 10: (0, 10, []), 11: (1, 10, [10])}
    bad = {r.id: r.reason for r in h.orphans(nodes, d).collect()}
    assert bad == {20: "missing_manager", 21: "missing_manager", 30: "cycle", 31: "cycle",
                   32: "cycle", 40: "cycle"}
    totals = {r.id: (r.reports, r.subtree_salary)
              for r in h.subtree_totals(nodes, d, "id", "parent", "salary").collect()}
    assert totals[1] == (4, 15.0) and totals[5] == (0, 5.0) and totals[10] == (1, 21.0)


def test_subtree_totals_of_a_long_chain_with_a_wide_end(spark):
    # 0 <- 1 <- ... <- 299, and 200 leaves below the last one.
    rows = [(i, i - 1 if i else None) for i in range(300)] + [(1000 + i, 299) for i in range(200)]
    nodes = spark.createDataFrame(rows, "id bigint, parent bigint").withColumn("pay", F.lit(0.1))
    got = {r.id: (r.reports, r.subtree_salary) for r in h.subtree_totals(nodes, nodes, "id", "parent", "pay").collect()}
    below = {i: 499 - i if i < 300 else 0 for i, _ in rows}
    assert got == {i: (n, (n + 1) / 10) for i, n in below.items()}


def test_pointer_jumping_equals_level_walk(spark):
    random.seed(11)
    rows = [(i, None if i < 3 else random.randint(0, i - 1)) for i in range(400)]
    rows += [(1000, 1001), (1001, 1000), (1002, 1001), (1003, 5000), (1004, 1003), (1005, 1005)]
    for nodes in (_forest(spark), spark.createDataFrame(rows, "id bigint, parent bigint")):
        walk = sorted((r.id, r.depth, r.root_id) for r in h.depths(nodes).collect())
        jump = sorted((r.id, r.depth, r.root_id) for r in h.depths_by_jumping(nodes).collect())
        assert jump == walk


def test_level_walk_broadcasts_no_level(spark, monkeypatch):
    nodes, plans = _forest(spark), []
    checkpoint = type(nodes).checkpoint

    def noted(df, eager=True):
        kept = checkpoint(df, eager)
        # Only a plan that has run shows the joins chosen by size.
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return kept

    monkeypatch.setattr(type(nodes), "checkpoint", noted)
    h.depths(nodes, with_chain=True)
    joins = [plan for plan in plans if "Join" in plan]
    assert joins and not any("Broadcast" in plan for plan in joins)


def test_recursion_broadcasts_no_step(spark, scratch):
    rows = [(1, None), (2, 1), (3, 2)]
    (spark.createDataFrame(rows, "emp_id bigint, manager_id bigint").write.parquet(f"{scratch}/employees.parquet"))
    walk = primitives.recursive_query(spark, scratch)
    for setting in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        assert walk.sparkSession.conf.get(setting) == "-1"
    assert sorted(map(tuple, walk.collect())) == [(1, 0), (2, 1), (3, 2)]


def test_hierarchy_depth_limit_raises(spark):
    with pytest.raises(h.DepthLimitExceeded):
        h.depths(_forest(spark), max_depth=2)
    with pytest.raises(h.DepthLimitExceeded):
        h.depths_by_jumping(_forest(spark), max_depth=2)


def test_assign_tasks_branches(spark):
    catalog = spark.createDataFrame(
        [(i, f"t{i}", f"d{i}") for i in range(6)], "task_id bigint, task_name string, difficulty string")
    import datetime as dt
    base = dt.datetime(2026, 1, 1)
    eps = spark.createDataFrame([
        (1, 7, base, "m", "t3", None), (2, 7, base + dt.timedelta(1), "m", "nope", -7),
        (3, 7, base + dt.timedelta(2), "m", None, None), (4, 7, base + dt.timedelta(3), "m", "", None),
        (5, 8, base, "m", None, None), (3, 7, base + dt.timedelta(2), "m", None, None),
    ], "episode_id bigint, session_id bigint, requested_at timestamp, model string, task_name string, seed bigint")
    got = {r.episode_id: (r.task_id, r.branch) for r in ep.assign_tasks(eps, catalog).collect()}
    assert got == {1: (3, "name"), 2: (5, "seed"), 3: (0, "rotation"), 4: (1, "rotation"),
                   5: (0, "rotation")}


def test_trim_stops_after_exact_match(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    rows = [(i, 1, seq, t + dt.timedelta(minutes=seq), f"q{seq}", 0.2 if seq == 2 else 0.0,
             0.999 if seq == 2 else 0.2) for i, seq in zip(range(10, 15), [1, 2, 3, 4, 5])]
    rows += [(20 + s, 2, s, t, "q", 0.0, 0.5) for s in range(1, 8)]
    df = spark.createDataFrame(rows, "attempt_id bigint, episode_id bigint, seq int, submitted_at timestamp, "
                                     "query string, exact_match double, reward double")
    kept = {(r.episode_id, r.step_number): r.done for r in ep.trim_episodes(df).collect()}
    assert kept == {(1, 1): False, (1, 2): True, (2, 1): False, (2, 2): False, (2, 3): False,
                    (2, 4): False, (2, 5): True}


def test_frequent_items_bounds(spark):
    random.seed(5)
    items = [f"m{min(int(random.expovariate(0.3)), 60)}" for _ in range(20000)]
    df = spark.createDataFrame([(x,) for x in items], "message string").repartition(7)
    k = 50
    est = {r.message: r.est_count for r in frequent_items(df, "message", k).collect()}
    exact = Counter(items)
    n = len(items)
    for m, c in exact.items():
        e = est.get(m, 0)
        assert c - n / (k + 1) <= e <= c
