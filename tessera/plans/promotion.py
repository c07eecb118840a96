"""From a finished hyperparameter search to the model that is served."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models
from tessera.operators.tuning import MomentumTrainer
from tessera.plans.housing import PREPARE, WIDTH, Run, read_split, trained_run, training_rows, validate
from tessera.plans.trials import STEPS, best_trial

log = logging.getLogger(__name__)

PROMOTE = "promotion"
CURRENT, TUNED = "current", "tuned"


def slot_scales(rows: DataFrame, width: int = WIDTH) -> list[tuple[float, float]]:
    """Mean and population standard deviation of each slot; the deviation of a constant slot is 0."""
    slots = [F.get("features", F.lit(place)) for place in range(width)]
    found = rows.agg(*[F.struct(F.avg(x), F.when(F.min(x) == F.max(x), 0.0).otherwise(F.stddev_pop(x))) for x in slots]).first()
    return [tuple(pair) for pair in found]


def train_scaled(rows: DataFrame, lr: float, momentum: float, steps: int = STEPS) -> tuple[float, list[float]]:
    """Intercept and weights for features as they are, trained on slots of mean 0 and deviation 1.

    Constant slots count as 0, so they get no weight.
    """
    scales = slot_scales(rows)
    scaled = F.array(*[(F.get("features", F.lit(place)) - mean) / deviation if deviation else F.lit(0.0)
                       for place, (mean, deviation) in enumerate(scales)])
    intercept, *weights = MomentumTrainer(rows.select(scaled.alias("features"), "label"), WIDTH).train({0: (lr, momentum)}, steps)[0].w
    weights = [weight / deviation if deviation else weight * 0.0 for weight, (_, deviation) in zip(weights, scales)]
    return intercept - sum(weight * mean for weight, (mean, _) in zip(weights, scales)), weights


def measures(run: Run, data: Run) -> tuple[float | None, float | None]:
    """Held-out accuracy and loss of a run's saved model; NULL if its terms aren't finite."""
    intercept, weights = models.coefficients(models.load_model(run.model_path))
    if not all(map(math.isfinite, [intercept, *weights])):
        return None, None
    found = {row.metric: row.value for row in validate(run, data).where("metric like 'Test %'").collect()}
    return found["Test accuracy"], found["Test loss"]


def tuned_model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the parameters of the best trial and serve that model if it beats the current one.

    Both models are saved under their runs and validated as loaded, on the same held-out rows. The tuned one takes
    features as they are, like the current one, so scoring jobs can use either run. The name of the run that is
    served is stored with the current run, in its step ``promotion``.
    """
    current = trained_run(spark, data_dir)
    runs, parameters = {CURRENT: current}, {CURRENT: (None, None, None)}
    best = best_trial(spark, data_dir).orderBy("loss", "trial_id").first()
    if best:
        runs[TUNED], parameters[TUNED] = Run.fresh(spark, "tuned"), (best.trial_id, best.lr, best.momentum)
        given = [math.nan if value is None else value for value in (best.lr, best.momentum)]
        models.save_model(models.given_logistic(spark, *train_scaled(training_rows(read_split(current, PREPARE)), *given)), runs[TUNED].model_path)
    found = {model: measures(run, current) for model, run in runs.items()}
    better = best and found[TUNED][0] is not None and found[TUNED][0] > found[CURRENT][0]
    served = TUNED if better else CURRENT
    log.info("serving the %s model: %s", served, runs[served].name)
    current.artifacts.save(PROMOTE, "served", spark.createDataFrame([(served, runs[served].name)], "model string, run string").coalesce(1))
    return spark.createDataFrame([(model, *parameters[model], *found[model], model == served) for model in runs],
                                 "model string, trial_id long, lr double, momentum double, accuracy double, loss double, serving boolean")
