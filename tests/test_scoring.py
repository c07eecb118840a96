"""Held-out metrics, the calculation step, request parsing and scoring, the generated table."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck, normalized, sized_dir
from tessera.functions.numeric import floor_divmod
from tessera.functions.requests import parse_request
from tessera.operators import models
from tessera.__main__ import main
from tessera.plans import calc, classification, holdout, housing, serving
from tessera.streaming.serving import stream_request_scoring

SCORING = {"requests": serving.inference_request_scoring, "stream": stream_request_scoring,
           "rows": housing.housing_batch_score}

CHECKED = [
    ("array_argmax", holdout.array_argmax, holdout.ARRAY_ARGMAX_SQL),
    ("holdout_accuracy_loss", holdout.holdout_accuracy_loss, holdout.HOLDOUT_ACCURACY_LOSS_SQL),
    ("holdout_confusion_matrix", holdout.holdout_confusion_matrix, holdout.HOLDOUT_CONFUSION_MATRIX_SQL),
    ("calc_workflow", calc.calc_workflow, calc.CALC_WORKFLOW_SQL),
    ("json_instances", serving.json_instances, serving.JSON_INSTANCES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CHECKED, ids=[c[0] for c in CHECKED])
@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_matches_sql(spark, name, job, sql, size):
    data_dir = sized_dir(size)
    assert_same(job(spark, data_dir), duck(data_dir, sql), digits=15)


def test_floor_divmod_matches_numpy(spark):
    pairs = [(-7.0, 2.0), (7.0, -2.0), (1.0, 0.1), (1.0, 0.0), (1.0, -0.0), (5.0, 7.0), (-4.0, 2.0),
             (4.0, -2.0), (float("nan"), 2.0), (None, 2.0), (3.5, -1.25), (-0.0, 3.0)]
    df = spark.createDataFrame(pairs, "x double, b double")
    got = df.select(floor_divmod(F.col("x"), F.col("b")).alias("r")).collect()
    for (x, b), row in zip(pairs, got):
        if x is None or b == 0:
            assert row.r is None
            continue
        q, r = np.divmod(x, b)
        if math.isnan(q):
            assert math.isnan(row.r.quotient) and math.isnan(row.r.remainder)
            continue
        assert (row.r.quotient, row.r.remainder) == (q, r)
        assert math.copysign(1, row.r.remainder) == math.copysign(1, r)


def test_python_step_equals_native_step(spark, odd_dir):
    native = calc.calc_workflow(spark, odd_dir)
    typed = calc.python_step(spark, odd_dir)
    assert normalized(native.collect()) == normalized(typed.collect())


def test_request_parsing_reasons(spark):
    bodies = [  # made-up request bodies for the test
        ('{"instances":[[1,2,3,4,5,6,7,8]]}', None), ('{"instances":[[1,2,3', "malformed_json"),
        ('{"x":1}', "missing_instances"), ('{"instances":[]}', "empty_instances"),
        ('{"instances":[[1,2,3,4,5,6,7]]}', "bad_instance"), (None, "null_body"),
        ('{"instances":[[1,2,3,4,5,6,7,8], null]}', "bad_instance"),
        ('{"instances":[[1,2,3,4,5,6,7,"NaN"]]}', "malformed_json"),
        ('{"instances":[[1,2,3,4,5,6,7,"Infinity"]]}', "malformed_json"),
        ('{"instances":[[1,2,3,4,5,6,7,NaN]]}', "malformed_json"),
        ("{'instances':[[1,2,3,4,5,6,7,8]]}", "malformed_json"),
        ('{"instances":[[1,2,3,4,5,6,7,8]]} and more', "malformed_json"),
        ('{"instances":[[1,2,3,4,5,6,7,8]]}, {}', "malformed_json"),
        ('{"instances":[[1,2,3,4,5,6,7,8]]}]', "malformed_json"),
        (' {\n "instances" : [[1,2,3,4,5,6,7,8]] , "signature_name":"s"}\n', None)]
    df = spark.createDataFrame([(b,) for b, _ in bodies], "body string")
    got = [r.p.reason for r in df.select(parse_request("body", 8).alias("p")).collect()]
    assert got == [r for _, r in bodies]


def test_request_scoring_matches_model(spark, small_dir):
    got = serving.inference_request_scoring(spark, small_dir).collect()
    from tessera.plans.housing import trained_run
    run = trained_run(spark, small_dir)
    b, w = models.coefficients(models.load_model(run.model_path))
    bodies = {r.request_id: r.body for r in serving.predict_requests(spark, small_dir).collect()}
    expected = {}
    for rid, body in bodies.items():
        try:
            inst = json.loads(body)["instances"]
        except (TypeError, ValueError, KeyError):
            continue
        if not inst or any(not isinstance(v, list) or len(v) != 8 for v in inst):
            continue
        for k, v in enumerate(inst):
            p = 1 / (1 + math.exp(-(b + sum(x * y for x, y in zip(w, v)))))
            expected[(rid, k)] = p
    assert len(got) == len(expected)
    for r in got:
        p = expected[(r.request_id, r.instance_index)]
        assert abs(r.scores[1] - p) < 1e-9 and r.prediction == (1 if p > 0.5 else 0)


def test_classification_table_and_fit(spark, mid_dir):
    table = classification.classification_table(spark, mid_dir)
    rows = table.collect()
    n = len(rows)
    assert n == spark.read.parquet(f"{mid_dir}/housing_samples.parquet").count()
    share = sum(r.label for r in rows) / n
    assert abs(share - 0.5) <= max(0.01, 1.5 / math.sqrt(n))
    again = classification.classification_table(spark, mid_dir).repartition(7).collect()
    assert normalized(rows) == normalized(again)
    terms = {r.term: r.coefficient for r in classification.classification_model_fit(spark, mid_dir).collect()}
    x = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows], dtype=float)
    w = np.array([terms["intercept"], terms["x0"], terms["x1"]])
    xb = np.hstack([np.ones((n, 1)), x])
    p = 1 / (1 + np.exp(-(xb @ w)))
    grad = xb.T @ (p - y) + np.array([0.0, w[1], w[2]])
    assert np.abs(grad).max() <= 1e-6 * n
    assert ((p > 0.5) == (y == 1)).mean() >= 0.8


def test_table_step_applies_a_frame_function(spark, odd_dir):
    from tessera.functions.udf import table_step

    def step(frame):
        out = frame[["run_id"]].copy()
        with np.errstate(divide="ignore", invalid="ignore"):
            q, r = np.divmod(frame["a"].to_numpy(dtype="float64") + 4.0, frame["b"].to_numpy(dtype="float64"))
        out["quotient"], out["remainder"] = q, r
        return out

    rows = calc.calc_requests(spark, odd_dir).where("a IS NOT NULL AND b IS NOT NULL AND b != 0 "
                                                    "AND NOT isnan(a) AND NOT isnan(b)")
    typed = table_step(rows.select("run_id", "a", "b"), step, "run_id bigint, quotient double, remainder double")
    native = calc.calc_workflow(spark, odd_dir).join(rows.select("run_id"), "run_id").select("run_id", "quotient", "remainder")
    assert normalized(typed.collect()) == normalized(native.collect())


def test_single_calculation_runs(spark):
    assert tuple(calc.calc_run(spark).first()) == (0.0, 5.0, 17.0)
    assert tuple(calc.calc_run(spark, 7, 8, 17).first()) == (1.0, 3.0, 18.0)
    assert tuple(calc.calc_run(spark, -11, 2, 0).first()) == (-4.0, 1.0, -4.0)


def test_scoring_with_an_existing_run_trains_nothing(spark, small_dir, tmp_path, monkeypatch):
    run = housing.trained_run(spark, small_dir).name
    want = {name: normalized(job(spark, small_dir).collect()) for name, job in SCORING.items()}
    # only what is to be scored is there, and fitting is an error
    os.symlink(f"{small_dir}/predict_requests.parquet", tmp_path / "predict_requests.parquet")
    monkeypatch.setattr(models, "fit_logistic", None)
    for name, job in SCORING.items():
        tables = small_dir if name == "rows" else str(tmp_path)
        assert normalized(job(spark, tables, run=run).collect()) == want[name]
    main(["plans.serving.inference_request_scoring", str(tmp_path), str(tmp_path / "scores"), "--run", run])
    assert normalized(spark.read.parquet(str(tmp_path / "scores")).collect()) == want["requests"]
    with pytest.raises(Exception):
        serving.inference_request_scoring(spark, str(tmp_path), run=f"{run}-unknown")
