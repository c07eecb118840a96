"""A seeded, labelled two-feature table for a binary classifier, and a model fitted on it.

Each row draws its class and its noise from keyed uniforms of its ``row_id``, so the table is the
same for a seed whatever the partitioning. Classes sit at opposite corners ``(-1, -1)`` and
``(1, 1)`` with unit normal noise on both (informative) features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import work_dir
from tessera.functions.random import keyed_normal, keyed_uniform
from tessera.operators import models
from tessera.sources.tables import read_table

SEED = "42"
CLASS_SEPARATION = 1.0


def classification_rows(keys: DataFrame, key: str = "row_id", seed: str = SEED,
                        separation: float = CLASS_SEPARATION) -> DataFrame:
    label = (keyed_uniform(f"{seed}/class", key) < F.lit(0.5)).cast("int")
    centre = (F.col("label") * F.lit(2) - F.lit(1)).cast("double") * F.lit(separation)
    return (keys.select(F.col(key).alias("row_id")).withColumn("label", label)
            .select("row_id", F.array(centre + keyed_normal(f"{seed}/x0", "row_id"),
                                      centre + keyed_normal(f"{seed}/x1", "row_id")).alias("features"),
                    "label"))


def classification_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One generated row per ``housing_samples`` row id."""
    return classification_rows(read_table(spark, data_dir, "housing_samples").select("row_id"))


def classification_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model (C = 1, unscaled) on the generated table, save it and return its
    terms ``intercept``, ``x0`` and ``x1``."""
    model = models.fit_logistic(classification_table(spark, data_dir))
    path = models.save_model(model, f"{work_dir(spark, 'classification_model')}/model")
    return models.coefficient_rows(spark, models.load_model(path))
