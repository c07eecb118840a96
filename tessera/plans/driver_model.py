"""A model of whether a driver's conversion rate rises, from the feature source to current predictions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import epoch_micros, parse_utc, utc_instant
from tessera.operators import models
from tessera.plans.features import OUTCOME_WITHIN, driver_training_set, materialize_latest_features
from tessera.plans.housing import TRAIN, VALIDATE, Run

FIRST_WEEK = "2026-03-08T00:00:00Z"
WEEKS = 13
WEEK = timedelta(days=7)


def inputs() -> Column:
    """The model's inputs, as they are; an infinite rate counts as missing."""
    rate = F.when(F.abs("conv_rate") < F.lit(float("inf")), F.col("conv_rate"))
    return F.array(rate, F.col("avg_daily_trips").cast("double"))


def train_driver_model(run: Run, data_dir: str) -> bool:
    """Store the training set, fit the model on it and save both with the run.

    Returns whether there is a model: rows of a single label give none.
    """
    run.artifacts.save(TRAIN, "rows", driver_training_set(run.spark, data_dir))
    rows = run.artifacts.load(TRAIN, "rows")
    least, most = rows.agg(F.min("label"), F.max("label")).first()
    if least == most:
        return False
    models.save_model(models.fit_logistic(rows.select(inputs().alias("features"), "label")), run.model_path)
    return True


def driver_model_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past requests and score every driver's current online features with the reloaded model.

    ``rise_probability`` is NULL for drivers without usable features, and for all without a model.
    """
    run = Run.fresh(spark, "driver_model")
    probability = F.lit(None).cast("double")
    if train_driver_model(run, data_dir):
        intercept, weights = models.coefficients(models.load_model(run.model_path))
        probability = models.probability(inputs(), intercept, weights)
    return materialize_latest_features(spark, data_dir).select(
        "driver_id", "conv_rate", "avg_daily_trips", probability.alias("rise_probability"))


def weekly_models(rows: DataFrame, starts: list) -> tuple[list[int], dict[int, Column]]:
    """For each week, the number of rows whose outcome was known when it started, and the probability that a model
    fitted on them gives. Weeks whose rows lack one of the labels, or that have nothing to predict, get no model."""
    time, label = F.col("event_timestamp"), F.col("label")
    known = [time < utc_instant(start - OUTCOME_WITHIN) for start in starts]
    asked = [(time >= utc_instant(start)) & (time < utc_instant(start + WEEK)) for start in starts]
    counts = rows.agg(*[F.count_if(condition) for before, week in zip(known, asked)
                        for condition in (before & (label == 0), before & (label == 1), week)]).first()
    found = {}
    for week, before in enumerate(known):
        if all(counts[3 * week:3 * week + 3]):
            found[week] = models.probability("features", *models.coefficients(models.fit_logistic(rows.where(before))))
    return [counts[3 * week] + counts[3 * week + 1] for week in range(len(starts))], found


def driver_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model retrained every week on earlier requests would have predicted the week that followed.

    A request trains a week's model only if its outcome lay before the week. Each week's accuracy and loss are
    logged with the run; they are NULL for weeks without requests or without a model.
    """
    run = Run.fresh(spark, "driver_backtest")
    run.artifacts.save(TRAIN, "rows", driver_training_set(spark, data_dir).select("event_timestamp", inputs().alias("features"), "label"))
    rows = run.artifacts.load(TRAIN, "rows")
    starts = [parse_utc(FIRST_WEEK) + week * WEEK for week in range(WEEKS)]
    training_rows, found = weekly_models(rows, starts)

    week = F.floor((F.unix_micros("event_timestamp") - epoch_micros(FIRST_WEEK)) / (WEEK // timedelta(microseconds=1))).cast("int")
    p = F.coalesce(F.lit(None).cast("double"), *[F.when(F.col("week") == number, column) for number, column in found.items()])
    actual = F.when(F.col("label") == 1, F.col("p")).otherwise(1 - F.col("p"))
    tested = (rows.withColumn("week", week).withColumn("p", p).groupBy("week")
              .agg(F.count("*").alias("test_rows"), F.avg(((F.col("p") > 0.5).cast("int") == F.col("label")).cast("double")).alias("accuracy"),
                   F.avg(-F.log(F.least(F.greatest(actual, F.lit(models.CLIP)), F.lit(1 - models.CLIP)))).alias("loss")))
    weeks = spark.createDataFrame(list(zip(range(WEEKS), starts, training_rows)), "week int, week_start timestamp, training_rows long")
    run.artifacts.save(VALIDATE, "weeks", weeks.join(tested, "week", "left").select(
        "week_start", "training_rows", F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "accuracy", "loss"))
    stored = run.artifacts.load(VALIDATE, "weeks")
    named = [F.struct(F.concat(F.lit(f"{name}, week of "), F.col("week_start").cast("string")).alias("name"), F.col(name).alias("value"))
             for name in ("accuracy", "loss")]
    run.metrics.log(VALIDATE, stored.select(F.inline(F.array(*named))).where("value is not null"))
    return stored
