"""Binary logistic models: fitting with MLlib, saving and loading, scoring as a projection, and
held-out metrics.

The fitted objective is ``C * sum(log-loss) + 0.5 * |w|^2`` with an unpenalised intercept and the
features used as they are. MLlib minimises ``mean(log-loss) + regParam / 2 * |w|^2``, the same
minimiser when ``regParam = 1 / (C * n)``; with ``standardization=False`` the penalty applies to the
unscaled weights while the optimiser still works in a well-conditioned scaled space.

Scoring uses the saved model's coefficients in a plain column expression, so a scoring pass is one
projection inside whole-stage code generation, and invalid rows get NULL scores instead of failing
the job.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.arrays import first_argmax, is_complete_vector

CLIP = 1e-15


def fit_logistic(rows: DataFrame, features: str = "features", label: str = "label", c: float = 1.0,
                 max_iter: int = 1000, tol: float = 1e-12) -> LogisticRegressionModel:
    """Fit the L2-penalised binary logistic regression on rows of ``(features array, label)``.

    The row count fixes ``regParam``; it is the only value brought to the driver. The rows are
    persisted (memory, spilling to disk) for the count and the optimiser's passes, and released after.
    """
    data = rows.select(array_to_vector(F.col(features)).alias("features"),
                       F.col(label).cast("double").alias("label")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = data.count()
        if n == 0:
            raise ValueError("no training rows")
        lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / (c * n),
                                elasticNetParam=0.0, standardization=False, fitIntercept=True,
                                maxIter=max_iter, tol=tol, family="binomial")
        model = lr.fit(data)
        if model.summary.totalIterations >= max_iter:
            raise RuntimeError(f"the fit has not converged after {max_iter} iterations")
        return model
    finally:
        data.unpersist()


def given_logistic(spark: SparkSession, intercept: float, weights: list[float]) -> LogisticRegressionModel:
    """A binary logistic model with known terms, as another program may have found them."""
    jvm_model = spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    weights = _py2java(spark.sparkContext, Vectors.dense(weights))
    return LogisticRegressionModel(jvm_model(f"given_{uuid.uuid4().hex[:12]}", weights, float(intercept)))


def save_model(model: LogisticRegressionModel, path: str) -> str:
    """Save to a new location; an existing model at ``path`` is an error, never replaced."""
    model.write().save(path)
    return path


def load_model(path: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(path)


def coefficients(model: LogisticRegressionModel) -> tuple[float, list[float]]:
    return float(model.intercept), [float(w) for w in model.coefficients.toArray()]


def coefficient_rows(spark, model: LogisticRegressionModel) -> DataFrame:
    """One row per term: ``intercept`` and ``x0`` .. ``x{k-1}``, with its coefficient."""
    b, w = coefficients(model)
    rows = [("intercept", b)] + [(f"x{i}", v) for i, v in enumerate(w)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def probability(features: Column | str, intercept: float, weights: list[float]) -> Column:
    """``1 / (1 + exp(-(intercept + w . x)))`` for a complete feature array, else NULL."""
    x = F.col(features) if isinstance(features, str) else features
    margin = F.lit(0.0)
    for i, w in enumerate(weights):
        margin = margin + F.lit(w) * F.get(x, F.lit(i))
    margin = margin + F.lit(intercept)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return F.when(is_complete_vector(x, len(weights)), p)


def score_columns(features: Column | str, intercept: float, weights: list[float]) -> tuple[Column, Column]:
    """``(scores, prediction)``: ``[1 - p, p]`` and the position of the first largest score."""
    p = probability(features, intercept, weights)
    scores = F.when(p.isNotNull(), F.array(F.lit(1.0) - p, p))
    return scores, first_argmax(scores)


def accuracy_and_loss(rows: DataFrame, label: str = "label", scores: str = "scores") -> DataFrame:
    """``rows``, ``accuracy`` and mean cross-entropy ``loss`` over rows whose label is set and whose
    score array covers it; the true class's score is clipped to [1e-15, 1 - 1e-15]."""
    used = rows.where(F.col(label).isNotNull() & F.col(scores).isNotNull()
                      & (F.size(scores) >= F.col(label) + F.lit(1)))
    p_true = F.get(F.col(scores), F.col(label))
    clipped = F.least(F.greatest(p_true, F.lit(CLIP)), F.lit(1.0 - CLIP))
    correct = F.coalesce(first_argmax(scores) == F.col(label), F.lit(False)).cast("double")
    return used.agg(F.count(F.lit(1)).alias("rows"), F.avg(correct).alias("accuracy"),
                    F.avg(-F.log(clipped)).alias("loss"))


def confusion_cells(rows: DataFrame, labels: tuple[int, ...] = (0, 1), label: str = "label",
                    scores: str = "scores") -> DataFrame:
    """``(actual, predicted, n)`` for every pair of class labels, empty cells included.

    All cells are counted by one aggregate, so no grid of labels has to be joined in.
    """
    used = rows.where(F.col(label).isNotNull() & F.col(scores).isNotNull() & (F.size(scores) > F.lit(0)))
    pred = first_argmax(scores)
    cells = [(a, p) for a in labels for p in labels]
    counts = used.agg(*[F.count_if((F.col(label) == F.lit(a)) & (pred == F.lit(p))).alias(f"c{a}_{p}")
                        for a, p in cells])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(a).cast("int").alias("actual"), F.lit(p).cast("int").alias("predicted"),
                 F.col(f"c{a}_{p}").alias("n")) for a, p in cells])))
