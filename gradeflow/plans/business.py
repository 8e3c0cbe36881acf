"""Analyses over the business tables: employees, accounts and payments, products and order lines.

Facts are aggregated before they are joined to their dimension (so a hot key
is reduced by partial aggregation before any shuffle), date filters run on the
raw text column so they reach the Parquet scan, and top-k per group uses the
window-limit plan.  Sorted outputs carry an explicit ``pos`` or ``rank``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeflow.operators.money import exact_product_sum, exact_sum
from gradeflow.operators.ordering import number_rows, top_per_group
from gradeflow.operators.slices import running_totals
from gradeflow.sources.tables import Tables


# --- reusable operators ----------------------------------------------------

def segment_listing(df: DataFrame, segment: str, value: str, columns: list[str], measure: str,
                    key: str) -> DataFrame:
    """Members of one exact segment value, by ``measure`` descending then ``key``, with ``pos``."""
    members = df.where(F.col(segment) == value).select(key, *columns)
    ranked = number_rows(members, [F.col(measure).desc(), F.col(key).asc()])
    return ranked.select("pos", key, *columns)


def entity_totals(entities: DataFrame, facts: DataFrame, on: str, amount: str,
                  above: float | None = None, name: str = "name") -> DataFrame:
    """Per entity: total of ``amount`` over its facts (0 with none) and fact count.

    Facts are summed per key first, then left-joined to the entities, so every
    entity appears once and facts naming no entity drop out.  With ``above``,
    only totals strictly greater are kept.
    """
    sums = facts.groupBy(on).agg(exact_sum(amount).alias("_total"),
                                 F.count(F.lit(1)).alias("_n"))
    joined = entities.select(on, name).join(sums, on, "left")
    out = joined.select(on, name,
                        F.coalesce(F.col("_total"), F.lit(0.0)).alias("total_value"),
                        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_payments"))
    if above is not None:
        out = out.where(F.col("total_value") > above)
    return out


def line_revenue(lines: DataFrame, products: DataFrame, by: list[str]) -> DataFrame:
    """Lines summed per (``by``, product) first, then priced: revenue and units per ``by``+product."""
    per_product = lines.groupBy(*by, "product_id").agg(F.sum("quantity").alias("units"))
    priced = per_product.join(products, "product_id", "inner")
    return priced


def period_label(col: str, unit: str = "month") -> F.Column:
    """Year ('YYYY') or year-month ('YYYY-MM') of an ISO date stored as text."""
    return F.substring(F.col(col), 1, 4 if unit == "year" else 7)


def in_year(col: str, year: int) -> F.Column:
    """Half-open range on the raw ISO text, [year-01-01, year+1-01-01), pushed to the scan."""
    return (F.col(col) >= F.lit(f"{year:04d}-01-01")) & (F.col(col) < F.lit(f"{year + 1:04d}-01-01"))


def period_totals(payments: DataFrame, year: int) -> DataFrame:
    """Payment totals and counts per month of ``year``."""
    return (payments.where(in_year("created_at", year))
            .groupBy(period_label("created_at").alias("year_month"))
            .agg(exact_sum("amount").alias("total_revenue"),
                 F.count(F.lit(1)).alias("n_payments")))


# --- queries over a folder of tables ---------------------------------------

def segment_listing_engineering(spark: SparkSession, root: str) -> DataFrame:
    """Engineering employees (exact department string), best paid first."""
    t = Tables(spark, root)
    return segment_listing(t.employees, "department", "Engineering",
                           ["first_name", "last_name", "salary"], "salary", "emp_id")


def account_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total payments and payment count for every account, 0 when it has none."""
    t = Tables(spark, root)
    return entity_totals(t.accounts, t.payments, "account_id", "amount")


def entity_totals_above(spark: SparkSession, root: str, above: float = 200.0) -> DataFrame:
    """Accounts whose payment total exceeds ``above``, largest first, with ``pos``."""
    t = Tables(spark, root)
    totals = entity_totals(t.accounts, t.payments, "account_id", "amount", above=above)
    ranked = number_rows(totals, [F.col("total_value").desc(), F.col("account_id").asc()])
    return ranked.select("pos", "account_id", "name", "total_value")


def top_product_per_region(spark: SparkSession, root: str) -> DataFrame:
    """The product with the most units sold in each region; lower product id wins ties."""
    t = Tables(spark, root)
    names = t.products.select("product_id", F.col("name").alias("product_name"))
    totals = (t.order_lines.groupBy("region", "product_id")
              .agg(F.sum("quantity").alias("total_qty"))
              .join(names, "product_id", "inner"))
    top = top_per_group(totals, ["region"], [F.col("total_qty").desc(), F.col("product_id").asc()], 1)
    return top.select("region", "product_id", "product_name",
                      F.col("total_qty").cast("bigint").alias("total_qty")).orderBy("region")


def category_revenue(spark: SparkSession, root: str, above: float = 5000.0) -> DataFrame:
    """Revenue (price x quantity) per category above ``above``, largest first, with ``pos``."""
    t = Tables(spark, root)
    priced = line_revenue(t.order_lines, t.products, [])
    per_cat = priced.groupBy("category").agg(
        exact_product_sum("price", "units").alias("total_revenue"))
    kept = per_cat.where(F.col("total_revenue") > above)
    ranked = number_rows(kept, [F.col("total_revenue").desc(), F.col("category").asc()])
    return ranked.select("pos", "category", "total_revenue")


def monthly_revenue(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Payment totals per month of ``year``; months without payments give no row."""
    t = Tables(spark, root)
    return period_totals(t.payments, year).orderBy("year_month")


def monthly_running_revenue(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Monthly totals of ``year`` with the running total since January."""
    t = Tables(spark, root)
    months = period_totals(t.payments, year)
    # At most twelve rows: the running sum runs on the aggregated months only.
    upto = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select("year_month", "total_revenue",
                         F.sum("total_revenue").over(upto).alias("running_revenue"))


def yearly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar year: total, payment count and distinct paying account ids."""
    t = Tables(spark, root)
    p = t.payments.withColumn("year", period_label("created_at", "year"))
    totals = p.groupBy("year").agg(exact_sum("amount").alias("total_revenue"),
                                   F.count(F.lit(1)).alias("n_payments"))
    payers = (p.select("year", "account_id").distinct()
               .groupBy("year").agg(F.count(F.lit(1)).alias("n_accounts")))
    return totals.join(payers, "year", "left").select(
        "year", "total_revenue", "n_payments",
        F.coalesce(F.col("n_accounts"), F.lit(0)).alias("n_accounts"))


def top_accounts_per_month(spark: SparkSession, root: str, year: int = 2024, k: int = 3
                           ) -> DataFrame:
    """For each month of ``year``, the ``k`` accounts with the largest payment totals."""
    t = Tables(spark, root)
    per = (t.payments.where(in_year("created_at", year))
           .groupBy(period_label("created_at").alias("year_month"), "account_id")
           .agg(exact_sum("amount").alias("total")))
    named = per.join(t.accounts.select("account_id", "name"), "account_id", "inner")
    top = top_per_group(named, ["year_month"], [F.col("total").desc(), F.col("account_id").asc()], k)
    return top.select("year_month", "rank", "account_id", "name", "total")


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that never made a payment."""
    t = Tables(spark, root)
    payers = t.payments.select("account_id").distinct()
    return t.accounts.select("account_id", "name").join(payers, "account_id", "left_anti")


def region_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and units per (region, category), per region, and overall."""
    t = Tables(spark, root)
    priced = line_revenue(t.order_lines, t.products, ["region"])
    priced = priced.withColumn("_rev", F.col("price").cast("decimal(30,8)")
                               * F.col("units").cast("decimal(20,0)"))
    rolled = priced.rollup("region", "category").agg(
        F.sum("_rev").cast("double").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.grouping_id().alias("_g"))
    return rolled.select("region", "category", "revenue", "units")


def category_top_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest revenue in each category."""
    t = Tables(spark, root)
    priced = line_revenue(t.order_lines, t.products, [])
    priced = priced.withColumn(
        "revenue", (F.col("price").cast("decimal(30,8)") * F.col("units").cast("decimal(20,0)"))
        .cast("double"))
    top = top_per_group(priced, ["category"], [F.col("revenue").desc(), F.col("product_id").asc()], k)
    return top.select("category", "rank", "product_id", "name", "revenue")


def product_share_top(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` products on the most order lines, with their share of all lines."""
    t = Tables(spark, root)
    lines = t.order_lines
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.col("lines").desc(), F.col("product_id").asc()).limit(k)
    ranked = number_rows(top, [F.col("lines").desc(), F.col("product_id").asc()], name="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "product_id", "lines",
                         (F.col("lines") / total).alias("share"))


def department_top_salaries(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` best-paid employees of each department string as stored."""
    t = Tables(spark, root)
    top = top_per_group(t.employees, ["department"],
                        [F.col("salary").desc(), F.col("emp_id").asc()], k)
    return top.select("department", "rank", "emp_id", "first_name", "last_name", "salary")


def department_payroll(spark: SparkSession, root: str) -> DataFrame:
    """Headcount and salary totals per department string."""
    t = Tables(spark, root)
    return t.employees.groupBy("department").agg(
        F.count(F.lit(1)).alias("headcount"),
        exact_sum("salary").alias("total_salary"),
        F.avg(F.col("salary").cast("decimal(30,8)")).cast("double").alias("avg_salary"),
        F.max("salary").alias("max_salary"))


def outsold_products(spark: SparkSession, root: str) -> DataFrame:
    """For each product, how many are both strictly cheaper and sold strictly more.

    A larger number of units agrees with a smaller one down to some bit, where
    it has 1 and the other 0.  So for each bit, products meet only those that
    share the bits above it, and a running count along the price answers them:
    rows grow with the products times the bits of the highest number of units.
    """
    t = Tables(spark, root)
    sold = t.order_lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    products = (t.products.join(sold, "product_id", "left")
                .select("product_id", "price", F.coalesce("units", F.lit(0)).alias("units")))
    low, high = products.agg(F.min("units"), F.max("units")).first()
    if low is None:
        return products.withColumn("outsold_by", F.lit(0).cast("bigint"))
    bits = max(1, (high - low).bit_length())
    levels = (products.withColumn("above", F.col("units") - low)
              .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(bits - 1))))
              .withColumn("one", F.expr("shiftright(above, bit) & 1"))
              .withColumn("above", F.expr("shiftright(above, bit + 1)")))
    # At one price, products ask before they count.
    counted = running_totals(levels, ["price", "one"], {"more": "one"}, by=("bit", "above"))
    return (counted.groupBy("product_id", "price", "units")
            .agg(F.sum(F.expr("IF(one = 0, more, 0)")).alias("outsold_by")))
