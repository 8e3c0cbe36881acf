"""Loading fails if any single file differs from the declared schema."""

import pytest

from gradeflow.sources.tables import SchemaMismatch, load_tables


def test_every_file_needs_every_column(spark, scratch):
    folder = f"{scratch}/accounts.parquet"
    full = spark.createDataFrame([(1, "Ann")], "account_id long, name string")
    full.coalesce(1).write.parquet(folder)
    assert [tuple(r) for r in load_tables(spark, scratch, ["accounts"])[1].collect()] == [("accounts", 1, 2)]
    full.coalesce(1).write.mode("append").parquet(folder)
    assert load_tables(spark, scratch, ["accounts"])[1].first().n_rows == 2
    full.drop("name").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="name"):
        load_tables(spark, scratch, ["accounts"])
