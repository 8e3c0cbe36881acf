"""Declared schemas of every table the jobs read.

Reading with a declared schema keeps scans cheap (no inference) and lets the
loader reject files whose columns or types differ.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Business tables that the six analyses read.
BUSINESS_DDL = {
    "employees": "emp_id BIGINT, first_name STRING, last_name STRING, department STRING, "
                 "salary DOUBLE, manager_id BIGINT",
    "accounts": "account_id BIGINT, name STRING",
    "payments": "payment_id BIGINT, account_id BIGINT, amount DOUBLE, created_at STRING",
    "products": "product_id BIGINT, name STRING, category STRING, price DOUBLE",
    "order_lines": "line_id BIGINT, region STRING, product_id BIGINT, quantity BIGINT",
}

# The grading service's task catalog, expected results and logs.
GRADING_DDL = {
    "repair_tasks": "task_id BIGINT, task_name STRING, difficulty STRING, bug_type STRING, "
                    "objective STRING, schema_sql STRING, seed_sql STRING, broken_query STRING",
    "golden_cells": "task_id BIGINT, pos BIGINT, col_idx INT, col_name STRING, kind STRING, "
                    "f64 DOUBLE, i64 BIGINT, txt STRING",
    "episodes": "episode_id BIGINT, session_id BIGINT, requested_at TIMESTAMP, model STRING, "
                "task_name STRING, seed BIGINT",
    "attempts": "attempt_id BIGINT, episode_id BIGINT, seq INT, submitted_at TIMESTAMP, "
                "logged_at TIMESTAMP, model STRING, reply STRING, explanation STRING, "
                "exec_error STRING",
    "result_cells": "attempt_id BIGINT, pos BIGINT, col_idx INT, col_name STRING, kind STRING, "
                    "f64 DOUBLE, i64 BIGINT, txt STRING",
    "step_responses": "response_id BIGINT, run_id BIGINT, step INT, received_at TIMESTAMP, "
                      "payload STRING",
}

TABLE_DDL = {**BUSINESS_DDL, **GRADING_DDL}

# What users of the products do; read as a log of its own.
EVENT_DDL = {
    "events": "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
}

# Primary keys of each table (golden and result cells are keyed per cell).
PRIMARY_KEYS = {
    "employees": ["emp_id"],
    "accounts": ["account_id"],
    "payments": ["payment_id"],
    "products": ["product_id"],
    "order_lines": ["line_id"],
    "repair_tasks": ["task_id"],
    "golden_cells": ["task_id", "pos", "col_idx"],
    "episodes": ["episode_id"],
    "attempts": ["attempt_id"],
    "result_cells": ["attempt_id", "pos", "col_idx"],
    "step_responses": ["response_id"],
}

# Columns that may hold NULL; every other declared column is required.
NULLABLE_COLUMNS = {
    "employees": {"manager_id"},
    "repair_tasks": {"bug_type"},
    "golden_cells": {"f64", "i64", "txt"},
    "episodes": {"task_name", "seed"},
    "attempts": {"reply", "explanation", "exec_error"},
    "result_cells": {"f64", "i64", "txt"},
}

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES = [
    ("payments", "account_id", "accounts", "account_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("employees", "manager_id", "employees", "emp_id"),
    ("golden_cells", "task_id", "repair_tasks", "task_id"),
    ("attempts", "episode_id", "episodes", "episode_id"),
    ("result_cells", "attempt_id", "attempts", "attempt_id"),
]


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of a table."""
    return StructType.fromDDL({**TABLE_DDL, **EVENT_DDL}[name])


def column_names(name: str) -> list[str]:
    """Declared column names of a table, in order (no session needed)."""
    return [part.split()[0] for part in TABLE_DDL[name].split(",")]


def required_columns(name: str) -> list[str]:
    """Declared columns of ``name`` that must never be NULL, in declared order."""
    optional = NULLABLE_COLUMNS.get(name, set())
    return [c for c in column_names(name) if c not in optional]
