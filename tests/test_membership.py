"""The table of bits passes every row with a listed id and hardly any other."""

from gradeflow.operators.membership import likely_among


def test_listed_ids_pass(spark):
    rows = spark.createDataFrame([(i,) for i in range(-5_000, 5_000)] + [(None,)], "attempt_id bigint")
    listed = [*range(-5_000, 5_000, 7), 2**62]
    ids = spark.createDataFrame([(i,) for i in listed], "i bigint")
    passed = {r.attempt_id for r in likely_among(rows, "attempt_id", ids).collect()}
    assert {i for i in listed if i < 5_000} <= passed and len(passed) < len(listed) + 20
    assert likely_among(rows, "attempt_id", ids.limit(0)).count() == 0
