"""The filter passes every row with a listed id and hardly any other."""

from gradeflow.llm.membership import likely_among


def test_listed_ids_pass(spark):
    rows = spark.createDataFrame([(i, str(i)) for i in range(-5_000, 5_000)] + [(None, "x")], "doc_id long, text string")
    listed = [*range(-5_000, 5_000, 7), 2**62]
    passed = rows.where(likely_among("doc_id", spark.createDataFrame([(i,) for i in listed], "i long"))).collect()
    assert {i for i in listed if i < 5_000} <= {r.doc_id for r in passed} and len(passed) < len(listed) + 20
    assert rows.where(likely_among("doc_id", spark.createDataFrame([], "i long"))).count() == 0
