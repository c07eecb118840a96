"""The housing workflow: SQL-checked preparation steps, and a model checked against a Newton solver."""

from __future__ import annotations

import math

import numpy as np
import pytest

from table_checks import assert_same, duck
from tessera.functions.arrays import binarize, cap_slot, first_argmax
from tessera.plans import housing

CHECKED = [
    ("train_test_split", housing.train_test_split, housing.TRAIN_TEST_SPLIT_SQL),
    ("binarize_label", housing.binarize_label, housing.BINARIZE_LABEL_SQL),
    ("cap_feature", housing.cap_feature, housing.CAP_FEATURE_SQL),
    ("housing_dataset_load", housing.housing_dataset_load, housing.HOUSING_DATASET_LOAD_SQL),
    ("housing_preprocessing", housing.housing_preprocessing, housing.HOUSING_PREPROCESSING_SQL),
    ("housing_feature_stats", housing.housing_feature_stats, housing.HOUSING_FEATURE_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir, sql))


def test_scalar_edges(spark):
    df = spark.createDataFrame(
        [(200000.0, [49.0, 1.0, 49.0]), (200001.0, [1.0, 1.0, 50.0]), (float("nan"), [1.0, 2.0, 52.0]),
         (None, [1.0, 1.0, float("nan")]), (1.0, [1.0, 1.0, None]), (2.0, [70.0, 80.0]), (3.0, None)],
        "v double, f array<double>")
    got = df.select(binarize("v", 200000).alias("b"), cap_slot("f", 2, 50).alias("c")).collect()
    assert [r.b for r in got] == [0, 1, 0, None, 0, 0, 0]
    caps = [r.c for r in got]
    assert caps[0] == [49.0, 1.0, 49.0] and caps[1] == [1.0, 1.0, 50.0] and caps[2] == [1.0, 2.0, 50.0]
    assert math.isnan(caps[3][2]) and caps[4] == [1.0, 1.0, None] and caps[5] == [70.0, 80.0] and caps[6] is None
    argmax = spark.createDataFrame([([0.2, 0.8],), ([0.5, 0.5],), ([],), (None,), ([1.0, float("nan")],),
                                    ([None, 0.3, 0.1],)], "s array<double>")
    assert [r.p for r in argmax.select(first_argmax("s").alias("p")).collect()] == [1, 0, None, None, 1, 1]


def _newton(x, y, c=1.0):
    xb = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xb.shape[1])
    penalty = np.eye(xb.shape[1])
    penalty[0, 0] = 0.0
    for _ in range(200):
        p = 1 / (1 + np.exp(-(xb @ w)))
        grad = c * xb.T @ (p - y) + penalty @ w
        hess = c * (xb.T * (p * (1 - p))) @ xb + penalty
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_training_reaches_the_minimiser(spark, mid_dir):
    run = housing.Run.fresh(spark)
    housing.load_dataset(run, mid_dir)
    housing.preprocess(run)
    terms = {r.term: r.coefficient for r in housing.train(run).collect()}
    rows = housing.training_rows(housing.read_split(run, housing.PREPARE)).collect()
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows], dtype=float)
    w = np.array([terms["intercept"]] + [terms[f"x{i}"] for i in range(8)])
    xb = np.hstack([np.ones((len(x), 1)), x])
    p = 1 / (1 + np.exp(-(xb @ w)))
    grad = xb.T @ (p - y) + np.concatenate([[0.0], w[1:]])
    assert np.abs(grad).max() <= 1e-6 * len(y) * 10
    exact = _newton(x, y)
    assert np.allclose(w, exact, rtol=1e-4, atol=1e-6)
    # a reloaded model predicts like the fitted one: scores from the saved coefficients
    scored = housing.score(run, housing.read_split(run, housing.PREPARE)).collect()
    for r in scored[:200]:
        f = r.features
        if f is None or len(f) != 8 or any(v is None or math.isnan(v) for v in f):
            assert r.scores is None and r.prediction is None
        else:
            q = 1 / (1 + math.exp(-(w[0] + sum(a * b for a, b in zip(w[1:], f)))))
            assert abs(r.scores[1] - q) < 1e-9 and r.prediction == (1 if q > 0.5 else 0)


def test_validation_metrics_match_brute_force(spark, small_dir):
    run = housing.trained_run(spark, small_dir)
    got = {r.metric: r.value for r in housing.validate(run).collect()}
    scored = housing.score(run, housing.read_split(run, housing.PREPARE).where("split = 'test'")).collect()
    used = [r for r in scored if r.scores is not None and r.label is not None]
    acc = sum(1 for r in used if r.prediction == r.label) / len(used)
    loss = sum(-math.log(min(max(r.scores[r.label], 1e-15), 1 - 1e-15)) for r in used) / len(used)
    assert abs(got["Test accuracy"] - acc) < 1e-12 and abs(got["Test loss"] - loss) < 1e-9
    for a in (0, 1):
        for p in (0, 1):
            assert got[f"cm_{a}_{p}"] == sum(1 for r in used if r.label == a and r.prediction == p)
    logged = {r.name: r.value for r in run.metrics.scalars().collect()}
    assert logged["Test accuracy"] == got["Test accuracy"]
    assert logged["Train Data Shape"] == run.artifacts.load(housing.PREPARE, "x_train").count()
    assert run.metrics.matrices().count() == 4
    side = sorted(tuple(r) for r in run.artifacts.load_csv(housing.LOAD, "data_csv").collect())
    assert side == [(1, 4), (2, 5), (3, 6)]


def test_prepared_rows_equal_preprocessing_output(spark, odd_dir):
    from table_checks import normalized
    assert normalized(housing.prepared_rows(spark, odd_dir).collect()) == \
        normalized(housing.housing_preprocessing(spark, odd_dir).collect())


def test_workflow_equals_step_by_step_validation(spark, small_dir):
    whole = {r.metric: r.value for r in housing.housing_training_workflow(spark, small_dir).collect()}
    steps = {r.metric: r.value for r in housing.housing_model_validation(spark, small_dir).collect()}
    assert set(whole) == {"Test accuracy", "Test loss", "cm_0_0", "cm_0_1", "cm_1_0", "cm_1_1"}
    assert whole.keys() == steps.keys() and all(abs(whole[k] - steps[k]) < 1e-9 for k in whole)
