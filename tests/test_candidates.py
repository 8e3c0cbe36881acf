"""Running submitted SQL: outcomes become data, and results keep their order as positions."""

import os
import threading
import time

from gradeflow.plans import candidates
from gradeflow.plans.candidates import (ANALYSIS_ERROR, EXECUTION_ERROR, OK, PARSE_ERROR, TIMEOUT,
                                        grade_submitted_queries, run_query, run_submitted_queries, table_session,
                                        to_cells)


def test_run_query_outcomes(spark, data_dir):
    session = table_session(spark, os.path.join(data_dir, "sf0.001"), ["employees", "payments"])
    result, status, _ = run_query(
        session, "SELECT emp_id, salary FROM employees ORDER BY salary DESC, emp_id;")
    assert status == OK
    rows = result.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-r.salary, r.emp_id))
    assert run_query(session, "DROP TABLE employees")[1] == PARSE_ERROR
    assert run_query(session, "SELECT 1; SELECT 2")[1] == PARSE_ERROR
    assert run_query(session, "   ")[1] == PARSE_ERROR
    assert run_query(session, "SELECT nope FROM employees")[1] == ANALYSIS_ERROR
    assert run_query(session, "SELECT CAST(created_at AS INT) FROM payments")[1] == EXECUTION_ERROR
    # The session stays usable after failed runs.
    assert run_query(session, "SELECT COUNT(*) AS n FROM employees")[1] == OK


def test_faults_keep_their_class_and_whole_message(spark, data_dir):
    session = table_session(spark, os.path.join(data_dir, "sf0.001"), ["employees"])
    # An unknown type is a parse error although its name does not say so.
    assert run_query(session, "SELECT CAST(emp_id AS NUMBERISH) FROM employees")[1] == PARSE_ERROR
    message = "line one " + "x" * 3000 + "\nline two"
    _, status, error = run_query(session, f"SELECT raise_error('{message}') FROM employees")
    assert status == EXECUTION_ERROR and "x" * 3000 in error and "line two" in error


def test_repeated_column_names_run(spark, data_dir):
    session = table_session(spark, os.path.join(data_dir, "sf0.001"), ["employees"])
    result, status, _ = run_query(
        session, "SELECT e.emp_id, m.emp_id FROM employees e JOIN employees m ON m.emp_id = e.manager_id")
    assert status == OK and result.columns == ["pos", "emp_id", "emp_id"]
    cells = to_cells(result, "attempt_id", 1)
    assert cells.count() == 2 * result.count()


def test_submitted_texts_are_run_and_graded(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    submitted = spark.read.parquet(f"{root}/submitted_queries.parquet")
    runs = {r.candidate_id: r for r in run_submitted_queries(spark, root).collect()}
    assert len(runs) == submitted.count()
    grades = {r.candidate_id: r for r in grade_submitted_queries(spark, root).collect()}
    for r in submitted.collect():
        if not (r.sql_text or "").strip():
            assert runs[r.candidate_id].status == PARSE_ERROR
        if r.candidate_id in grades:
            assert grades[r.candidate_id].status == runs[r.candidate_id].status
    assert any(g.exact_match > 0 for g in grades.values())


def test_text_must_be_a_query_by_itself(spark, data_dir):
    session = table_session(spark, os.path.join(data_dir, "sf0.001"), ["employees"])
    for text in ("SELECT 1 AS a) UNION ALL (SELECT 2 AS a", "EXTENDED SELECT 1", "SELECT 1) -- ("):
        assert run_query(session, text)[1] == PARSE_ERROR, text
    for text in ("(SELECT 1 AS a) UNION ALL (SELECT 2 AS a);", "WITH t AS (SELECT 1 AS a) SELECT a FROM t -- last"):
        assert run_query(session, text)[1] == OK, text


def test_runaway_query_ends_at_its_limit(spark, data_dir):
    session = table_session(spark, os.path.join(data_dir, "sf0.001"), ["employees"])
    # Made up to run far beyond the limit: every combination of four employees.
    endless = "SELECT SUM(a.salary * b.salary / (c.salary + d.salary)) AS s FROM " + ", ".join(
        f"employees {name}" for name in "abcd")
    started = time.monotonic()
    result, status, error = run_query(session, endless, timeout_s=1)
    assert (result, status) == (None, TIMEOUT) and "1 second" in error
    assert time.monotonic() - started < 60
    assert run_query(session, "SELECT COUNT(*) AS n FROM employees")[1] == OK


def test_submitted_texts_run_side_by_side(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "SELECT 1 AS a"), (2, "SELECT 2 AS b")], "text_id bigint, sql_text string")
    both = threading.Barrier(2)
    # Each run waits until the other one has begun.
    monkeypatch.setattr(candidates, "_execute", lambda df, *_: (both.wait(timeout=60) >= 0, OK, df.columns))
    assert candidates._run_each(spark, texts, 60) == {1: (True, OK, ["a"]), 2: (True, OK, ["b"])}


def test_time_limit_is_shared_and_ends_only_the_runaway_text(spark, data_dir):
    ended, running = threading.Event(), {"one", "two", "three"}
    started = time.monotonic()
    candidates._end_at_limit(ended, threading.Event(), running, 0.5, ended.set)
    assert 1.5 <= time.monotonic() - started < 10
    session = table_session(spark, os.path.join(data_dir, "sf0.001"), ["employees"])
    # Made up to run far beyond the limit: every combination of four employees.
    endless = "SELECT SUM(a.salary * b.salary / (c.salary + d.salary)) AS s FROM " + ", ".join(
        f"employees {name}" for name in "abcd")
    texts = spark.createDataFrame([(1, endless), (2, "SELECT COUNT(*) AS n FROM employees"), (3, "SELECT 1 AS a")],
                                  "text_id bigint, sql_text string")
    outcomes = candidates._run_each(session, texts, 5)
    assert {i: status for i, (_, status, _) in outcomes.items()} == {1: TIMEOUT, 2: OK, 3: OK}


def test_text_that_timed_out_beside_others_is_run_again_alone(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "SELECT 1 AS a"), (2, "SELECT 2 AS b")], "text_id bigint, sql_text string")
    seen = []

    def busy(df, timeout_s, running):
        seen.append(df.columns[0])
        return None, TIMEOUT if seen.count("a") == 1 and df.columns == ["a"] else OK, None

    monkeypatch.setattr(candidates, "_execute", busy)
    assert candidates._run_each(spark, texts, 60) == {1: (None, OK, None), 2: (None, OK, None)}
    assert sorted(seen) == ["a", "a", "b"]
