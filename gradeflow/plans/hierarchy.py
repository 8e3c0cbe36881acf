"""Reporting-line analyses over ``employees`` (``emp_id``, ``manager_id``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.operators import hierarchy as h
from gradeflow.sources.tables import Tables


def _employees(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).employees


def hierarchy_depth(spark: SparkSession, root: str, max_depth: int | None = None
                    ) -> DataFrame:
    """Distance of each employee from the root of their reporting tree (roots have depth 0)."""
    emp = _employees(spark, root)
    d = h.depths_by_jumping(emp, "emp_id", "manager_id", max_depth)
    out = d.join(emp.select("emp_id", "first_name", "last_name"), "emp_id")
    return out.select("emp_id", "first_name", "last_name",
                      F.col("depth").cast("int").alias("depth")).orderBy(
        "depth", "first_name", "emp_id")


def manager_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each employee with their direct manager's names (self-managed employees pair with themselves)."""
    emp = _employees(spark, root)
    managers = emp.select(F.col("emp_id").alias("manager_id"),
                          F.col("first_name").alias("manager_first_name"),
                          F.col("last_name").alias("manager_last_name"))
    return emp.select("emp_id", "manager_id").where(F.col("manager_id").isNotNull()) \
              .join(managers, "manager_id", "inner") \
              .select("emp_id", "manager_id", "manager_first_name", "manager_last_name")


def management_chain(spark: SparkSession, root: str) -> DataFrame:
    """Manager ids from the direct manager up to the root, for every employee under a root."""
    emp = _employees(spark, root)
    d = h.depths(emp, "emp_id", "manager_id", with_chain=True)
    return d.select("emp_id", "root_id", "chain")


def subtree_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Count of direct and indirect reports and the salary total of each employee's subtree."""
    emp = _employees(spark, root)
    reached = h.depths_by_jumping(emp, "emp_id", "manager_id")
    return h.subtree_totals(emp, reached, "emp_id", "manager_id", "salary")


def hierarchy_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Employees that reach no root: their chain hits a missing manager or loops."""
    emp = _employees(spark, root)
    reached = h.depths_by_jumping(emp, "emp_id", "manager_id")
    return h.orphans(emp, reached, "emp_id", "manager_id")
