"""Model ability and task difficulty from solved and unsolved episodes.

The model is P(solved) = 1 / (1 + exp(-(a_model - b_task))), fitted by
maximizing the log-likelihood minus 0.5 * (sum a^2 + sum b^2).  That is an
L2-penalized logistic regression on one-hot features [model, task] without
intercept: with coefficients w_model = a and w_task = -b, the logit is
a - b.  MLlib minimizes mean loss + regParam / 2 * ||w||^2, so
regParam = 1 / N (N observations, as weights) gives the same optimum.
Observations are first collapsed to (model, task, solved) with counts as
weights, so the optimizer's passes run over at most models x tasks x 2 rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.plans.episodes import _summary
from gradeflow.plans.grading import grading
from gradeflow.session import stored


def fit_ability_difficulty(observations: DataFrame, model: str = "model", task: str = "task_name",
                           label: str = "solved") -> DataFrame:
    """Fit the scale; returns kind ('model' or 'task'), name, value and n (observations)."""
    cells = (observations.groupBy(model, task, F.col(label).cast("double").alias("label"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    # The fit reads these few rows many times, the observations only once.
    cells = stored(cells, "fit")
    total = cells.agg(F.sum("weight")).first()[0] or 0.0
    model_idx = StringIndexer(inputCol=model, outputCol="_m", stringOrderType="alphabetAsc").fit(cells)
    task_idx = StringIndexer(inputCol=task, outputCol="_t", stringOrderType="alphabetAsc").fit(cells)
    indexed = task_idx.transform(model_idx.transform(cells))
    encoded = OneHotEncoder(inputCols=["_m", "_t"], outputCols=["_mv", "_tv"], dropLast=False) \
        .fit(indexed).transform(indexed)
    features = VectorAssembler(inputCols=["_mv", "_tv"], outputCol="features").transform(encoded)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            fitIntercept=False, standardization=False, elasticNetParam=0.0,
                            regParam=1.0 / total if total else 0.0, maxIter=1000, tol=1e-12)
    fitted = lr.fit(features)
    coef = fitted.coefficients.toArray().tolist()
    models, tasks = list(model_idx.labels), list(task_idx.labels)
    spark = observations.sparkSession
    params = spark.createDataFrame(
        [("model", m, float(coef[i])) for i, m in enumerate(models)]
        + [("task", t, -float(coef[len(models) + j])) for j, t in enumerate(tasks)],
        "kind string, name string, value double")
    n = F.sum("weight").cast("bigint").alias("n")
    counts = (cells.groupBy(F.lit("model").alias("kind"), F.col(model).alias("name")).agg(n)
              .unionByName(cells.groupBy(F.lit("task").alias("kind"), F.col(task).alias("name")).agg(n)))
    return params.join(counts, ["kind", "name"], "inner")


def task_difficulty_irt(spark: SparkSession, root: str) -> DataFrame:
    """Ability per model and difficulty per task from episodes with at least one kept step."""
    s = _summary(grading(spark, root)).where(F.col("steps") >= 1)
    return fit_ability_difficulty(s.select("model", "task_name", "solved"))
