"""Distribution distances against exact ones, and the driver model against a plain Newton fit."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck
from tessera.operators.drift import distance, summaries
from tessera.operators.models import coefficients, given_logistic, load_model, save_model
from tessera.plans import driver_model, features, housing, promotion, serving, trials


def exact_distance(some, others) -> float:
    some, others = np.sort(some), np.sort(others)
    both = np.concatenate([some, others])
    return np.abs(np.searchsorted(some, both, "right") / len(some) - np.searchsorted(others, both, "right") / len(others)).max()


def test_distance_is_near_the_exact_one(spark):
    # Made-up samples: skewed, tied, disjoint, equal, tiny and far apart in size.
    draw = random.Random(5)
    skewed = [draw.paretovariate(0.7) for _ in range(40_000)]
    tied = [float(draw.choice([1, 1, 1, 2, 5])) for _ in range(30_000)]
    cases = [(skewed, [x * 1.3 for x in skewed[:9000]]), (tied, [1.0, 2.0] * 500), (skewed, [-x for x in skewed]), (tied, tied * 2),
             ([3.0], [1.0, 2.0, 4.0]), (skewed, [2.0] * 7)]
    for some, others in cases:
        one, other = (summaries(spark.createDataFrame([(x,) for x in values] + [(None,)], "x double").repartition(7), [(0, F.col("x"))], "slot")
                      for values in (some, others))
        row = one.join(other.withColumnsRenamed({"values": "n", "quantiles": "q"}), "slot").select(
            "values", "n", distance(F.col("quantiles"), F.col("q")).alias("d")).first()
        assert (row["values"], row.n) == (len(some), len(others))
        assert row.d == pytest.approx(exact_distance(some, others), abs=0.0028)
    nothing = summaries(spark.createDataFrame([], "x double"), [(0, F.col("x"))], "slot").first()
    assert (nothing["values"], nothing.quantiles) == (0, None)


def test_request_drift_report(spark, odd_dir):
    trained = [row.features for row in housing.training_rows(housing.prepared_rows(spark, odd_dir)).collect()]
    asked = [row.features for row in serving.json_instances(spark, odd_dir).collect()]
    got = serving.request_drift_report(spark, odd_dir).orderBy("slot").collect()
    assert [row.slot for row in got] == list(range(8))
    for row in got:
        assert (row.training_values, row.request_values) == (len(trained), len(asked))
        assert row.distance == pytest.approx(exact_distance([x[row.slot] for x in trained], [x[row.slot] for x in asked]), abs=0.0028)


def minimiser(rows) -> np.ndarray:
    """Intercept and weights of the penalised logistic model, by Newton's method."""
    x = np.array([[1.0, row.conv_rate, row.avg_daily_trips] for row in rows])
    y = np.array([row.label for row in rows])
    w, penalty = np.zeros(3), np.diag([0.0, 1.0, 1.0])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
    return w


def test_driver_model_is_the_minimiser(spark, odd_dir):
    w = minimiser(features.driver_training_set(spark, odd_dir).collect())
    latest = {row.driver_id: row for row in features.materialize_latest_features(spark, odd_dir).collect()}
    got = driver_model.driver_model_workflow(spark, odd_dir).collect()
    assert len(got) == len(latest)
    for row in got:
        usable = row.conv_rate is not None and np.isfinite(row.conv_rate) and row.avg_daily_trips is not None
        expected = 1 / (1 + np.exp(-w @ [1.0, row.conv_rate, row.avg_daily_trips])) if usable else None
        assert row.rise_probability == (None if expected is None else pytest.approx(expected, abs=1e-6))
        assert str(row.conv_rate) == str(latest[row.driver_id].conv_rate)


def test_backtest_sees_earlier_outcomes_only(spark, odd_dir):
    rows = features.driver_training_set(spark, odd_dir).collect()
    got = driver_model.driver_model_backtest(spark, odd_dir).orderBy("week_start").collect()
    assert [row.week_start for row in got] == [datetime(2026, 3, 8) + timedelta(days=7 * week) for week in range(13)]
    for row in got:
        known = [r for r in rows if r.event_timestamp < row.week_start - timedelta(days=1)]
        asked = [r for r in rows if row.week_start <= r.event_timestamp < row.week_start + timedelta(days=7)]
        assert (row.training_rows, row.test_rows) == (len(known), len(asked))
        p = 1 / (1 + np.exp(-np.array([[1.0, r.conv_rate, r.avg_daily_trips] for r in asked]) @ minimiser(known)))
        y = np.array([r.label for r in asked])
        assert row.accuracy == pytest.approx(np.mean((p > 0.5) == y))
        assert row.loss == pytest.approx(-np.mean(np.log(np.where(y == 1, p, 1 - p))), abs=1e-6)


def test_one_label_gives_no_model(spark, tmp_path):
    spark.sql("""SELECT 1L AS driver_id, timestamp'2026-03-05 10:00:00' + make_interval(0, 0, 0, 0, id) AS event_timestamp,
                 CAST(NULL AS timestamp) AS created, id / 10D AS conv_rate, 3L AS avg_daily_trips FROM range(5)""") \
        .write.parquet(str(tmp_path / "driver_stats.parquet"))
    spark.sql("SELECT id AS request_id, 1L AS driver_id, timestamp'2026-03-05 10:30:00' + make_interval(0, 0, 0, 0, id) AS event_timestamp FROM range(4)") \
        .write.parquet(str(tmp_path / "entity_requests.parquet"))
    assert {row.label for row in features.driver_training_set(spark, str(tmp_path)).collect()} == {1}
    assert [tuple(row) for row in driver_model.driver_model_workflow(spark, str(tmp_path)).collect()] == [(1, 0.4, 3, None)]
    weeks = driver_model.driver_model_backtest(spark, str(tmp_path)).orderBy("week_start").collect()
    assert [tuple(row)[1:] for row in weeks] == [(4, 0, None, None)] * 13


def test_given_model_is_kept(spark, odd_dir, tmp_path):
    path = save_model(given_logistic(spark, -0.5, [0.25, -1.5]), str(tmp_path / "model"))
    assert coefficients(load_model(path)) == (-0.5, [0.25, -1.5])
    with pytest.raises(Exception, match="does not exist|PATH_NOT_FOUND"):
        serving.inference_request_scoring(spark, odd_dir, run=str(tmp_path / "none" / "run"))


def test_resource_report(spark, odd_dir):
    assert_same(trials.trial_resource_report(spark, odd_dir), duck(odd_dir, trials.TRIAL_RESOURCE_REPORT_SQL))


def test_promotion_validates_the_tuned_model(spark, odd_dir):
    rows = housing.prepared_rows(spark, odd_dir).collect()
    usable = [r for r in rows if r.label is not None and r.features is not None and len(r.features) == 8
              and all(x is not None and x == x for x in r.features)]
    x, y = np.array([r.features for r in usable]), np.array([r.label for r in usable])
    train = np.array([r.split == "train" for r in usable])
    deviation = x[train].std(axis=0)
    z = np.hstack([np.ones((len(x), 1)), (x - x[train].mean(axis=0)) / deviation])
    best = min(trials.best_trial(spark, odd_dir).collect(), key=lambda row: (row.loss, row.trial_id))
    w, v = np.zeros(9), np.zeros(9)
    for _ in range(10):
        v = best.momentum * v + (1 / (1 + np.exp(-z[train] @ w)) - y[train]) @ z[train] / train.sum()
        w = w - best.lr * v
    p = 1 / (1 + np.exp(-z[~train] @ w))
    current, tuned = promotion.tuned_model_promotion(spark, odd_dir).orderBy("model").collect()
    assert (tuned.trial_id, tuned.lr, tuned.momentum) == (best.trial_id, best.lr, best.momentum)
    assert tuned.accuracy == pytest.approx(np.mean((p > 0.5) == y[~train]))
    assert tuned.loss == pytest.approx(-np.mean(np.log(np.where(y[~train] == 1, p, 1 - p))), abs=1e-9)
    assert tuned.serving == (tuned.accuracy > current.accuracy) != current.serving


def test_scaled_training_leaves_constant_slots_out(spark):
    rows = spark.createDataFrame([([float(i)] + [3.3] * 7, int(i > 4)) for i in range(10)], "features array<double>, label int")
    intercept, weights = promotion.train_scaled(rows, 0.5, 0.5)
    assert weights[0] > 0 and weights[1:] == [0.0] * 7
    assert intercept == pytest.approx(-4.5 * weights[0])
