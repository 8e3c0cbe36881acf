"""Prompts, constraint reports and expected-result checks against direct Python computations."""

import os

import pyarrow.parquet as pq

from gradeflow.plans import episodes


def _folder(data_dir, name):
    root = os.path.join(data_dir, name)
    return root if os.path.isdir(root) else os.path.join(os.path.dirname(data_dir.rstrip("/")), name)


def test_prompts(spark):
    # An invented task, before a first step and after a failed one.
    first = ("CREATE TABLE boats (id INT)", "INSERT INTO boats VALUES (4)", "SELECT idd FROM boats", "List all boats.")
    df = spark.createDataFrame(
        [(1, *first, None, None), (2, *first, "SELECT x FROM boats", "no column x "), (3, *first, "", "")],
        "n int, schema_sql string, sample_data string, broken_query string, objective string, "
        "last_query string, last_execution_result string")
    start = """## Schema
CREATE TABLE boats (id INT)

## Sample data
INSERT INTO boats VALUES (4)

## Objective
List all boats.

## Broken query
SELECT idd FROM boats

"""
    got = [r.p for r in df.orderBy("n").select(episodes.prompt_text().alias("p")).collect()]
    assert got == [
        start + "Return the corrected SQL:",
        start + "## Previous attempt\nSELECT x FROM boats\n\n## Result\nno column x \n\nReturn the corrected SQL:",
        start + "Return the corrected SQL:",
    ]
