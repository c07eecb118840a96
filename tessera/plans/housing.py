"""The housing model workflow: load and split, label, cap, train, save, score and validate.

Each step reads the previous step's stored outputs (artifacts under the run), so the steps can run
as separate jobs; the ``*_workflow`` functions chain them in one process. Row alignment is by
``row_id`` throughout, never by position.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import work_dir
from tessera.functions.arrays import binarize, cap_slot, is_complete_vector
from tessera.functions.random import keyed_uniform
from tessera.operators import models
from tessera.operators.metrics import MetricsLog
from tessera.operators.stats import describe_columns
from tessera.sources.artifacts import ArtifactStore
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

SPLIT_SEED = "109"
TEST_SHARE = 0.2
LABEL_THRESHOLD = 200_000.0
AGE_SLOT = 2
AGE_CAP = 50.0
WIDTH = 8

LOAD, PREPARE, TRAIN, VALIDATE = "load_dataset", "preprocessing", "train_model", "model_validation"


@dataclass
class Run:
    """Where one workflow run keeps its artifacts, model and metrics."""

    spark: SparkSession
    root: str
    run_id: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "housing") -> "Run":
        return cls(spark, work_dir(spark, label), uuid.uuid4().hex[:8])

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "Run":
        """The existing run whose ``name`` an earlier job has reported."""
        root, _, run_id = name.rstrip("/").rpartition("/")
        return cls(spark, root, run_id)

    @property
    def name(self) -> str:
        return f"{self.root}/{self.run_id}"

    @property
    def artifacts(self) -> ArtifactStore:
        return ArtifactStore(self.spark, f"{self.root}/artifacts", self.run_id)

    @property
    def metrics(self) -> MetricsLog:
        return MetricsLog(self.spark, f"{self.root}/metrics", self.run_id)

    @property
    def model_path(self) -> str:
        return self.artifacts.path(TRAIN, "model")


def split_column(key: str = "row_id", seed: str = SPLIT_SEED, test_share: float = TEST_SHARE):
    """'test' where the keyed uniform of the row id is below the test share, else 'train'."""
    return F.when(keyed_uniform(seed, key) < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))


def housing_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_samples")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, disjoint and complete 80/20 split by row id; no shuffle and no row order involved."""
    return housing_samples(spark, data_dir).select("row_id", split_column().alias("split"))


TRAIN_TEST_SPLIT_SQL = """
SELECT row_id,
       CASE WHEN ('0x' || substr(md5('109:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM housing_samples
"""


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label 1 where the house value is strictly above 200,000, else 0 (NaN 0, NULL NULL)."""
    return housing_samples(spark, data_dir).select("row_id", binarize("median_house_value", LABEL_THRESHOLD).alias("label"))


BINARIZE_LABEL_SQL = """
SELECT row_id, CASE WHEN median_house_value IS NULL THEN NULL
                    WHEN isnan(median_house_value) THEN 0
                    WHEN median_house_value > 200000 THEN 1 ELSE 0 END AS label
FROM housing_samples
"""


def cap_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median-age slot of every feature array clipped at 50; every row kept."""
    return housing_samples(spark, data_dir).select("row_id", cap_slot("features", AGE_SLOT, AGE_CAP).alias("features"))


CAP_FEATURE_SQL = """
SELECT row_id,
       CASE WHEN features IS NULL THEN NULL
            ELSE list_transform(generate_series(1, len(features)),
                                lambda i: CASE WHEN i = 3 AND features[i] > 50 AND NOT isnan(features[i]) THEN 50.0
                                          ELSE features[i] END) END AS features
FROM housing_samples
"""


def prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the preprocessing step computed straight from the table, without storing
    artifacts: split, capped features and label per row."""
    return housing_samples(spark, data_dir).select(
        "row_id", split_column().alias("split"), cap_slot("features", AGE_SLOT, AGE_CAP).alias("features"),
        binarize("median_house_value", LABEL_THRESHOLD).alias("label"))


def load_dataset(run: Run, data_dir: str) -> DataFrame:
    """Split and label the housing rows and store inputs and labels of each split as artifacts,
    plus the small CSV side artifact of the step. Returns the split rows.

    The stored inputs carry their labels along, so that later steps need no join."""
    spark = run.spark
    rows = housing_samples(spark, data_dir).select(
        "row_id", split_column().alias("split"), "features",
        binarize("median_house_value", LABEL_THRESHOLD).alias("label"))
    store = run.artifacts
    for split in ("train", "test"):
        store.save(LOAD, f"x_{split}", rows.where(F.col("split") == split).select("row_id", "features", "label"))
        store.save(LOAD, f"y_{split}", store.load(LOAD, f"x_{split}").select("row_id", "label"))
    side = spark.range(1, 4).select(F.col("id").alias("a"), (F.col("id") + F.lit(3)).alias("b"))
    store.save_csv(LOAD, "data_csv", side)
    return read_split(run, LOAD)


def read_split(run: Run, step: str) -> DataFrame:
    """The rows of a step's artifacts, both splits."""
    train, test = (run.artifacts.load(step, f"x_{split}").select("row_id", F.lit(split).alias("split"), "features", "label")
                   for split in ("train", "test"))
    return train.unionByName(test)


def preprocess(run: Run) -> DataFrame:
    """Cap the median-age slot at 50 in both splits, log the training-set size and store the
    transformed inputs. Nothing is rescaled and no row is dropped."""
    store = run.artifacts
    for split in ("train", "test"):
        x = store.load(LOAD, f"x_{split}")
        store.save(PREPARE, f"x_{split}", x.withColumn("features", cap_slot("features", AGE_SLOT, AGE_CAP)))
    run.metrics.log_scalar(PREPARE, "Train Data Shape", store.load(PREPARE, "x_train"), F.count(F.lit(1)))
    return read_split(run, PREPARE)


def training_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where((F.col("split") == "train") & F.col("label").isNotNull()
                          & is_complete_vector("features", WIDTH))


def train(run: Run) -> DataFrame:
    """Fit the logistic model on the prepared training split and save it; returns its terms."""
    model = models.fit_logistic(training_rows(read_split(run, PREPARE)))
    models.save_model(model, run.model_path)
    return models.coefficient_rows(run.spark, models.load_model(run.model_path))


def score(run: Run, rows: DataFrame, features: str = "features") -> DataFrame:
    """Rows with ``scores`` and ``prediction`` from the saved model."""
    b, w = models.coefficients(models.load_model(run.model_path))
    scores, prediction = models.score_columns(features, b, w)
    return rows.withColumn("scores", scores).withColumn("prediction", prediction)


def validate(run: Run, data: Run | None = None) -> DataFrame:
    """Accuracy, loss and confusion counts of the saved model on the test split, as ``(metric,
    value)`` rows stored as the step's output and logged to the run's metrics. The split is that of
    the run ``data`` where the model's own run has none.

    The metrics are computed once, into the step artifact; the logs and the returned rows read
    that small artifact instead of recomputing the aggregates.
    """
    scored = score(run, read_split(data or run, PREPARE).where(F.col("split") == "test"))
    used = scored.where(F.col("scores").isNotNull() & F.col("label").isNotNull()).select("label", "scores")
    acc = models.accuracy_and_loss(used)
    cells = models.confusion_cells(used)
    scalar_rows = acc.select(F.inline(F.array(
        F.struct(F.lit("Test accuracy").alias("metric"), F.col("accuracy").alias("value")),
        F.struct(F.lit("Test loss").alias("metric"), F.col("loss").alias("value")))))
    cell_rows = cells.select(F.concat(F.lit("cm_"), F.col("actual").cast("string"), F.lit("_"),
                                      F.col("predicted").cast("string")).alias("metric"),
                             F.col("n").cast("double").alias("value"))
    store = run.artifacts
    store.save(VALIDATE, "metrics", scalar_rows.unionByName(cell_rows).coalesce(1))
    stored = store.load(VALIDATE, "metrics")
    metrics = run.metrics
    metrics.log(VALIDATE, stored.where(F.col("metric") == "Test accuracy").select(
        F.col("metric").alias("name"), "value"))
    matrix = stored.where(F.col("metric").startswith("cm_")).select(
        F.split("metric", "_")[1].alias("actual"), F.split("metric", "_")[2].alias("predicted"), "value")
    metrics.log_matrix(VALIDATE, "confusion_matrix", matrix, "actual", "predicted", "value", ["0", "1"])
    return stored


def housing_dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 80/20 by seeded row id, label by value above 200,000, store the step artifacts."""
    return load_dataset(Run.fresh(spark), data_dir)


HOUSING_DATASET_LOAD_SQL = f"""
SELECT s.row_id, s.split, h.features, b.label
FROM ({TRAIN_TEST_SPLIT_SQL}) s
JOIN housing_samples h ON h.row_id = s.row_id
JOIN ({BINARIZE_LABEL_SQL}) b ON b.row_id = s.row_id
"""


def housing_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split rows with the median-age slot capped at 50 in both splits."""
    run = Run.fresh(spark)
    load_dataset(run, data_dir)
    return preprocess(run)


HOUSING_PREPROCESSING_SQL = f"""
SELECT s.row_id, s.split, c.features, b.label
FROM ({TRAIN_TEST_SPLIT_SQL}) s
JOIN ({CAP_FEATURE_SQL}) c ON c.row_id = s.row_id
JOIN ({BINARIZE_LABEL_SQL}) b ON b.row_id = s.row_id
"""


def trained_run(spark: SparkSession, data_dir: str, label: str = "housing") -> Run:
    """A fresh run through load, preprocessing and training, with the model saved."""
    run = Run.fresh(spark, label)
    load_dataset(run, data_dir)
    preprocess(run)
    train(run)
    log.info("trained run: %s", run.name)
    return run


def housing_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the logistic model fitted on the prepared training split (and saved)."""
    run = Run.fresh(spark)
    load_dataset(run, data_dir)
    preprocess(run)
    return train(run)


def housing_batch_score(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Every prepared row (both splits) scored by the saved model of the named run, or of a new one."""
    if run:
        scored = score(Run.named(spark, run), prepared_rows(spark, data_dir))
    else:
        fresh = trained_run(spark, data_dir)
        scored = score(fresh, read_split(fresh, PREPARE))
    return scored.select("row_id", "scores", "prediction")


def housing_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy, loss and confusion counts of the saved model, logged to the run."""
    return validate(trained_run(spark, data_dir))


def housing_training_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole workflow as one job: load, split and label, cap, train, save, reload, validate."""
    run = Run.fresh(spark, "housing_workflow")
    load_dataset(run, data_dir)
    preprocess(run)
    train(run)
    return validate(run)


def housing_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per feature slot, over
    8-slot arrays, NULL and NaN values left out."""
    rows = housing_samples(spark, data_dir).where(F.size("features") == F.lit(WIDTH))
    cols = []
    for i in range(WIDTH):
        x = F.get(F.col("features"), F.lit(i))
        cols.append((i, F.when(~F.isnan(x), x)))
    return describe_columns(rows, cols, label="slot", label_type="int")


HOUSING_FEATURE_STATS_SQL = " UNION ALL ".join(
    f"""SELECT {i} AS slot, COUNT(v) AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev, MIN(v) AS min, MAX(v) AS max
FROM (SELECT CASE WHEN isnan(features[{i + 1}]) THEN NULL ELSE features[{i + 1}] END AS v
      FROM housing_samples WHERE len(features) = 8)""" for i in range(WIDTH))
