"""Single-operator queries: one relational building block each, over the full tables.

The six analyses are compositions of these operators; each is also exposed on
its own so it can be checked and timed in isolation.  They are plain DataFrame
calls (or one ``spark.sql`` text where the operator is SQL syntax, as for
named subqueries and recursion), so Catalyst plans them like any query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.operators.money import exact_product_sum, exact_sum
from gradeflow.operators.ordering import number_rows, top_per_group as first_in_group
from gradeflow.plans.business import in_year, period_label as label_of
from gradeflow.sources.tables import Tables, read_table


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Select, rename, add a literal and computed columns (concatenation, arithmetic)."""
    e = Tables(spark, root).employees
    return e.select(
        F.col("emp_id").alias("id"),
        F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
        (F.col("salary") * 12).alias("annual_salary"),
        (F.col("emp_id") + 1).alias("next_id"),
        F.lit("employee").alias("kind"))


def filter_equal(spark: SparkSession, root: str, department: str = "Engineering") -> DataFrame:
    """Employees whose department equals a string exactly (pushed to the scan)."""
    return Tables(spark, root).employees.where(F.col("department") == department)


def filter_range(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Payments in a half-open date range on the raw ISO text: start kept, end dropped."""
    return Tables(spark, root).payments.where(in_year("created_at", year))


def filter_null(spark: SparkSession, root: str) -> DataFrame:
    """Employees without a manager (the roots)."""
    return Tables(spark, root).employees.where(F.col("manager_id").isNull())


def named_subquery(spark: SparkSession, root: str) -> DataFrame:
    """A named intermediate result selected from, written with WITH in SQL."""
    session = spark.newSession()
    read_table(session, root, "order_lines").createOrReplaceTempView("order_lines")
    return session.sql("""
        WITH per_region AS (
            SELECT region, SUM(quantity) AS units, COUNT(*) AS lines
            FROM order_lines GROUP BY region)
        SELECT region, units, lines FROM per_region WHERE units > 0
    """)


def inner_join(spark: SparkSession, root: str) -> DataFrame:
    """Order lines matched to their product; lines naming no product drop out."""
    t = Tables(spark, root)
    return t.order_lines.join(t.products.select("product_id", "category", "price"),
                              "product_id", "inner")


def left_join_zero_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every account with its payment total, 0 for accounts without payments."""
    t = Tables(spark, root)
    sums = t.payments.groupBy("account_id").agg(exact_sum("amount").alias("_t"))
    return t.accounts.join(sums, "account_id", "left").select(
        "account_id", "name", F.coalesce(F.col("_t"), F.lit(0.0)).alias("total_value"))


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Line items joined to orders, customers, nations, regions and parts."""
    li = read_order_entry_table(spark, root, "lineitem").select("l_orderkey", "l_partkey", "l_quantity")
    o = read_order_entry_table(spark, root, "orders").select("o_orderkey", "o_custkey")
    c = read_order_entry_table(spark, root, "customer").select("c_custkey", "c_nationkey")
    n = read_order_entry_table(spark, root, "nation").select("n_nationkey", "n_regionkey")
    r = read_order_entry_table(spark, root, "region").select("r_regionkey", "r_name")
    p = read_order_entry_table(spark, root, "part").select("p_partkey", "p_type")
    joined = (li.join(o, li.l_orderkey == o.o_orderkey)
                .join(c, o.o_custkey == c.c_custkey)
                .join(n, c.c_nationkey == n.n_nationkey)
                .join(r, n.n_regionkey == r.r_regionkey)
                .join(p, li.l_partkey == p.p_partkey))
    return joined.select("l_orderkey", "l_partkey", "r_name", "p_type", "l_quantity")


def read_order_entry_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The shared order-entry tables (no declared schema here; their files carry it)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def parent_child_join(spark: SparkSession, root: str) -> DataFrame:
    """Employees joined to their managers (child to parent)."""
    e = Tables(spark, root).employees
    c, m = e.alias("c"), e.alias("m")
    return c.join(m, F.col("c.manager_id") == F.col("m.emp_id")).select(
        F.col("c.emp_id").alias("emp_id"), F.col("c.department").alias("department"),
        F.col("m.emp_id").alias("manager_id"), F.col("m.department").alias("manager_department"))


def group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum by two keys: order-line units per (region, product)."""
    return Tables(spark, root).order_lines.groupBy("region", "product_id").agg(
        F.sum("quantity").alias("units"))


def sum_product(spark: SparkSession, root: str) -> DataFrame:
    """Sum of price x quantity over two tables, per category."""
    t = Tables(spark, root)
    lines = t.order_lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    return lines.join(t.products, "product_id").groupBy("category").agg(
        exact_product_sum("price", "units").alias("revenue"))


def group_by_expression(spark: SparkSession, root: str) -> DataFrame:
    """Payments grouped on a computed key: the year-month of their date text."""
    return Tables(spark, root).payments.groupBy(label_of("created_at").alias("year_month")).agg(
        F.count(F.lit(1)).alias("payments"), exact_sum("amount").alias("total"))


def having_filter(spark: SparkSession, root: str, above: float = 100.0) -> DataFrame:
    """Groups kept when their aggregate strictly exceeds a threshold."""
    return (Tables(spark, root).order_lines.groupBy("product_id")
            .agg(F.sum("quantity").alias("units")).where(F.col("units") > above))


def rank_within_group(spark: SparkSession, root: str) -> DataFrame:
    """Products numbered within each region by units sold (desc), product id breaking ties.

    Numbered with range partitioning, so a region holding most products is
    spread over many tasks.
    """
    totals = group_sum(spark, root)
    ranked = number_rows(totals, [F.col("units").desc(), F.col("product_id").asc()],
                         by=["region"], name="rn")
    return ranked.withColumn("rn", F.col("rn").cast("int"))


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """Employees sorted by department ascending, then salary descending, then id, with ``pos``."""
    e = Tables(spark, root).employees.select("emp_id", "department", "salary")
    return number_rows(e, [F.col("department").asc_nulls_last(), F.col("salary").desc_nulls_last(),
                           F.col("emp_id").asc()])


def top_per_group(spark: SparkSession, root: str) -> DataFrame:
    """The first-ranked product of each region (planned as a partial window-group limit)."""
    return first_in_group(group_sum(spark, root), ["region"],
                          [F.col("units").desc(), F.col("product_id").asc()], 1, name="rn")


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Roots and managed employees concatenated by position, duplicates kept."""
    e = Tables(spark, root).employees
    roots = e.where(F.col("manager_id").isNull()).select("emp_id", F.lit(0).alias("level"))
    rest = e.where(F.col("manager_id").isNotNull()).select("emp_id", F.lit(1).alias("level"))
    return roots.union(rest)


def recursive_query(spark: SparkSession, root: str) -> DataFrame:
    """Depth from the roots with SQL recursion (anchor UNION ALL step until no new rows)."""
    session = spark.newSession()
    # The depth and size of a recursion are the data's.
    session.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    session.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    # Every step joins employees again; broadcast, they would come to the driver once a step.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    read_table(session, root, "employees").createOrReplaceTempView("employees")
    return session.sql("""
        WITH RECURSIVE walk(emp_id, depth) AS (
            SELECT emp_id, 0 FROM employees WHERE manager_id IS NULL
            UNION ALL
            SELECT e.emp_id, w.depth + 1 FROM employees e JOIN walk w ON e.manager_id = w.emp_id)
        SELECT emp_id, depth FROM walk
    """)


def period_label(spark: SparkSession, root: str) -> DataFrame:
    """Year and year-month labels of each payment date."""
    p = Tables(spark, root).payments
    return p.select("payment_id", label_of("created_at", "year").alias("year"),
                    label_of("created_at", "month").alias("year_month"))
