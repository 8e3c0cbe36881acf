"""Analyses on small invented tables with answers worked out by hand."""

from pyspark.sql import functions as F

from gradeflow.operators import hierarchy as h
from gradeflow.plans.business import entity_totals, period_totals, segment_listing


def test_segment_listing(spark):
    # All rows in this file are invented.
    crew = spark.createDataFrame([
        (11, "Odd", "Harbour", 310.5), (12, "Una", "Harbour", 912.0), (13, "Per", "Kitchen", 999.0),
        (14, "Siv", "Harbour", 310.5), (15, "Tor", "harbour ", 700.0)],
        "id bigint, name string, place string, pay double")
    got = segment_listing(crew, "place", "Harbour", ["name", "pay"], "pay", "id").orderBy("pos").collect()
    assert [tuple(r) for r in got] == [(1, 12, "Una", 912.0), (2, 11, "Odd", 310.5), (3, 14, "Siv", 310.5)]


def test_entity_totals_left_join_and_strict_threshold(spark):
    boats = spark.createDataFrame([(7, "Tern"), (8, "Auk"), (9, "Auk")], "id bigint, name string")
    catches = spark.createDataFrame([(1, 7, 40.25), (2, 9, 12.5), (3, 7, -0.25), (4, 9, 27.5), (5, 99, 8.0)],
                                    "catch_id bigint, id bigint, weight double")
    totals = {r.id: r.total_value for r in entity_totals(boats, catches, "id", "weight").collect()}
    assert totals == {7: 40.0, 8: 0.0, 9: 40.0}
    assert entity_totals(boats, catches, "id", "weight", above=40.0).count() == 0
    assert entity_totals(boats, catches, "id", "weight", above=39.99).count() == 2


def test_period_totals_half_open_year(spark):
    pay = spark.createDataFrame([
        (1, 5, 3.5, "2023-01-01T00:00:00"), (2, 5, 1.25, "2023-01-31"), (3, 6, -0.75, "2023-12-31"),
        (4, 6, 64.0, "2022-12-31"), (5, 6, 32.0, "2024-01-01")],
        "payment_id bigint, account_id bigint, amount double, created_at string")
    assert sorted(tuple(r) for r in period_totals(pay, 2023).collect()) == [
        ("2023-01", 4.75, 2), ("2023-12", -0.75, 1)]


def test_depths(spark):
    tree = spark.createDataFrame([(30, None), (10, 30), (20, 10), (40, 20), (50, 30), (60, None)],
                                 "id bigint, parent bigint")
    assert sorted((r.id, r.depth) for r in h.depths(tree).collect()) == [
        (10, 1), (20, 2), (30, 0), (40, 3), (50, 1), (60, 0)]
