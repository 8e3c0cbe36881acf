"""State carried over slices equals plain loops, with one key that holds most rows."""

import random

from pyspark.sql import functions as F

from gradeflow.operators.slices import latest_unlike, running_totals


def test_running_totals_of_a_hot_key(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b"]), at, rng.randint(-3, 5)) for at in rng.sample(range(9_000), 600)]
    df = spark.createDataFrame(rows, "k string, at int, v int")
    for by in ((), ("k",)):
        want, sums = [], {}
        for k, at, v in sorted(rows, key=lambda r: r[1]):
            key = k if by else None
            sums[key] = sums.get(key, 0) + v
            want.append((k, at, v, sums[key]))
        got = running_totals(df, ["at"], {"total": "v"}, by)
        assert sorted(map(tuple, got.collect())) == sorted(want)


def test_latest_row_of_another_kind(spark):
    rng = random.Random(8)
    # Long stretches of one kind, so that the answer often lies several slices back.
    rows, kind = [], "a"
    for i in range(900):
        kind = rng.choice("abc") if rng.random() < 0.01 else kind
        rows.append((i, rng.choice([1, 1, 1, 1, 2, 3]), i // 3, kind if rng.random() < 0.98 else rng.choice("abc")))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id int, user int, at int, kind string")
    got = latest_unlike(df, "user", "at", "kind", [F.col("row.id")]).select("id", "previous.id").collect()
    want = []
    for i, user, at, kind in rows:
        earlier = [(r[2], r[0]) for r in rows if r[1] == user and r[2] < at and r[3] != kind]
        want.append((i, max(earlier)[1] if earlier else None))
    assert sorted(map(tuple, got)) == sorted(want)
    assert latest_unlike(df.limit(0), "user", "at", "kind", [F.col("row.id")]).count() == 0
