"""Hyperparameter search jobs: SQL-checked trial analytics, the median-stop fixture and the
momentum trainer against NumPy."""

from __future__ import annotations

import math
import statistics
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck, sized_dir
from tessera.operators import tuning
from tessera.operators.tuning import MomentumTrainer, loss_curves, median_stops
from tessera.plans import trials as tr
from tessera.plans.housing import prepared_rows, training_rows

CHECKED = [
    ("trial_loss_curves", tr.trial_loss_curves, tr.TRIAL_LOSS_CURVES_SQL),
    ("median_stop_decisions", tr.median_stop_decisions, tr.MEDIAN_STOP_DECISIONS_SQL),
    ("search_budget_cutoff", tr.search_budget_cutoff, tr.SEARCH_BUDGET_CUTOFF_SQL),
    ("best_trial", tr.best_trial, tr.BEST_TRIAL_SQL),
    ("experiment_summary", tr.experiment_summary, tr.EXPERIMENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CHECKED, ids=[c[0] for c in CHECKED])
@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_matches_sql(spark, name, job, sql, size):
    data_dir = sized_dir(size)
    assert_same(job(spark, data_dir), duck(data_dir, sql), digits=12)


def test_median_stop_fixture(spark):
    t0 = datetime(2026, 3, 1)
    losses = {1: ("completed", [8, 6, 4]), 2: ("completed", [6, 4, 2]), 3: ("running", [9, 1, 1]),
              4: ("running", [7, 6, 5.5]), 5: ("running", [4, 9, 9])}
    trials = spark.createDataFrame([(t, "e", s) for t, (s, _) in losses.items()],
                                   "trial_id bigint, experiment string, status string")
    reports = spark.createDataFrame(
        [(t, i + 1, float(v), t0 + timedelta(minutes=i)) for t, (_, vs) in losses.items() for i, v in enumerate(vs)]
        + [(4, 2, 99.0, t0 - timedelta(days=1))],
        "trial_id bigint, step int, loss double, reported_at timestamp")
    got = {r.trial_id: (r.stop_step, r.median_at_stop) for r in median_stops(loss_curves(reports), trials).collect()}
    assert got == {3: (1, 7.0), 4: (3, 5.0), 5: (None, None)}
    one_done = trials.where("trial_id != 2")
    assert all(r.stop_step is None for r in median_stops(loss_curves(reports), one_done).collect())


def test_random_trials_refuses_known_names(spark, odd_dir):
    fresh = tr.random_trials(spark, odd_dir).collect()
    assert len(fresh) == 18 and all(0.01 <= r.lr <= 0.3 and 0.5 <= r.momentum <= 0.9 for r in fresh)
    assert fresh == tr.random_trials(spark, odd_dir).collect()
    assert tr.random_trials(spark, odd_dir, seed="8").collect() != fresh
    known = tr.trials_log(spark, odd_dir).first().experiment
    assert tr.random_trials(spark, odd_dir, experiment=known).count() == 0


def test_momentum_trainer_matches_numpy(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=0.5, size=300) > 0).astype(float)
    rows = spark.createDataFrame([(list(map(float, a)), int(b)) for a, b in zip(x, y)], "features array<double>, label int")
    trials = {1: (0.1, 0.9), 2: (0.3, 0.5)}
    states = MomentumTrainer(rows, 3).train(trials, 5)
    xb = np.hstack([np.ones((300, 1)), x])
    for t, (lr, m) in trials.items():
        w, v = np.zeros(4), np.zeros(4)
        for step in range(5):
            p = 1 / (1 + np.exp(-(xb @ w)))
            v = m * v + xb.T @ (p - y) / 300
            w = w - lr * v
            p = np.clip(1 / (1 + np.exp(-(xb @ w))), 1e-15, 1 - 1e-15)
            loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
            assert abs(states[t].losses[step] - loss) < 1e-12


def test_search_runs_end_to_end(spark, small_dir):
    rows = tr.median_stop_experiment(spark, small_dir).collect()
    assert 1 <= len(rows) <= 18
    assert sum(r.best for r in rows) == (1 if any(r.status == "completed" for r in rows) else 0)
    trained = tr.trial_training(spark, small_dir).collect()
    assert {r.trial_number for r in trained} == set(range(1, 19))
    assert all(1 <= r.step <= 10 for r in trained)


def test_trial_training_matches_numpy(spark, small_dir):
    from tessera.plans.housing import prepared_rows, training_rows
    got = {}
    for r in tr.trial_training(spark, small_dir).collect():
        got.setdefault(r.trial_number, []).append(r)
    rows = training_rows(prepared_rows(spark, small_dir)).collect()
    x = np.hstack([np.ones((len(rows), 1)), np.array([r.features for r in rows])])
    y = np.array([r.label for r in rows], dtype=float)
    for t in (1, 7, 18):
        reports = sorted(got[t], key=lambda r: r.step)
        lr, m = reports[0].lr, reports[0].momentum
        w, v = np.zeros(9), np.zeros(9)
        with np.errstate(over="ignore"):
            for r in reports:
                p = 1 / (1 + np.exp(-(x @ w)))
                v = m * v + x.T @ (p - y) / len(y)
                w = w - lr * v
                pc = np.clip(1 / (1 + np.exp(-(x @ w))), 1e-15, 1 - 1e-15)
                loss = -np.mean(y * np.log(pc) + (1 - y) * np.log(1 - pc))
                assert abs(r.loss - loss) <= 1e-9 * max(1.0, abs(loss))
        assert [r.step for r in reports] == list(range(1, len(reports) + 1))
        assert all(not r.failed for r in reports[:-1])


def replay(drawn, curves, goal, max_failed=3):
    """The search's rules applied to full loss curves, two trials at a time."""
    averages, results, failures, reached = [], [], 0, False
    for start in range(0, len(drawn), 2):
        if reached or failures >= max_failed:
            break
        finished = []
        for t, lr, m in drawn[start:start + 2]:
            status, steps = "completed", len(curves[t])
            for step in range(1, steps + 1):
                others = [a[step - 1] for a in averages if len(a) >= step]
                if not math.isfinite(curves[t][step - 1]):
                    status, steps = "failed", step
                elif len(others) >= 2 and min(curves[t][:step]) > statistics.median(others):
                    status, steps = "stopped", step
                else:
                    continue
                break
            losses = curves[t][:steps]
            finished.append((t, lr, m, status, steps, losses[-1], min(losses)))
        for t, _, _, status, steps, _, best in finished:
            failures += status == "failed"
            if status == "completed":
                averages.append([sum(curves[t][:k]) / k for k in range(1, steps + 1)])
                reached = reached or best <= goal
        results += finished
    return results


@pytest.mark.parametrize("reach_goal", [False, True])
def test_search_stops_trials_during_training(spark, small_dir, reach_goal):
    trainer = MomentumTrainer(training_rows(prepared_rows(spark, small_dir)), 8)
    drawn = [(1, 0.3, 0.5), (2, 0.01, 0.9), (3, 0.2, 0.7), (4, 0.05, 0.6), (5, 0.29, 0.89), (6, 0.1, 0.5), (7, 0.02, 0.55)]
    curves = {t: s.losses for t, s in trainer.train({t: (lr, m) for t, lr, m in drawn}, 6).items()}
    goal = min(curves[1]) if reach_goal else 0.0
    before = trainer.passes
    got = tr.search_in_waves(trainer, drawn, steps=6, goal=goal)
    assert got == replay(drawn, curves, goal)
    assert len(got) == (2 if reach_goal else 7)
    # a wave takes as many passes as its longest trial, and no pass serves a trial that has stopped
    assert trainer.passes - before == sum(max(r[4] for r in got[k:k + 2]) for k in range(0, len(got), 2))


def test_trial_losses_do_not_depend_on_the_other_trials(spark, small_dir):
    from tessera.plans.housing import prepared_rows, training_rows
    from tessera.operators.tuning import MomentumTrainer
    trainer = MomentumTrainer(training_rows(prepared_rows(spark, small_dir)), 8)
    alone = trainer.train({1: (0.07, 0.8)}, 4)[1].losses
    together = trainer.train({1: (0.07, 0.8), 2: (0.2, 0.6), 3: (0.011, 0.51)}, 4)[1].losses
    assert alone == together


def test_far_apart_steps_cost_no_rows_between(spark):
    # Made-up reports: completed trials report at the first and the thousand-millionth step only.
    trials_log = spark.createDataFrame([(1, "e", "completed"), (2, "e", "completed"), (3, "e", "running")],
                                       "trial_id long, experiment string, status string")
    reported = [(1, 1, 0.1), (1, 1_000_000_000, 0.1), (2, 1, 0.3), (2, 1_000_000_000, 0.3), (3, 1, 0.2), (3, 500_000_000, 0.25)]
    frame = spark.createDataFrame(reported, "trial_id long, step int, loss double").withColumn("reported_at", F.current_timestamp())
    curves = tuning.loss_curves(frame)
    assert tuning.completed_reach(curves, trials_log).count() == 4
    assert [tuple(row) for row in tuning.median_stops(curves, trials_log).collect()] == [("e", 3, None, None)]
    worse = tuning.loss_curves(frame.withColumn("loss", F.when(F.col("trial_id") == 3, F.col("loss") + 0.1).otherwise(F.col("loss"))))
    assert tuning.median_stops(worse, trials_log).first().stop_step == 1
