"""Hyperparameter search: random draws, loss curves, median early stopping, budgets and the best
trial, plus momentum gradient descent that trains many trials in one pass over the data.

Loss curves and stop decisions are grouped and windowed per trial or per (experiment, step), so
they scale with the number of trials; no trial's history is ever gathered on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.context import checkpoint_root
from tessera.functions.random import uniform_between

COMPLETED, RUNNING, FAILED, STOPPED = "completed", "running", "failed", "stopped"


# ---------------------------------------------------------------- random draws

def draw_trials(keys: DataFrame, experiment: str, seed: str, space: dict[str, tuple[float, float]],
                key: str = "trial_number") -> DataFrame:
    """One row per key with each parameter drawn independently and uniformly from its range,
    fixed by the seed, the experiment name and the key alone."""
    cols = [uniform_between(f"{seed}/{experiment}/{name}", key, lo, hi).alias(name)
            for name, (lo, hi) in space.items()]
    return keys.select(F.lit(experiment).alias("experiment"), F.col(key).cast("int").alias(key), *cols)


def absent_experiment(draws: DataFrame, log: DataFrame, experiment: str) -> DataFrame:
    """The draws, or no rows if the experiment name already appears in the trial log."""
    taken = log.select("experiment").where(F.col("experiment") == F.lit(experiment)).limit(1)
    return draws.join(taken, "experiment", "left_anti")


# ---------------------------------------------------------------- loss curves

def loss_curves(reports: DataFrame) -> DataFrame:
    """One kept report per (trial, step) and its running best and running average.

    The kept report has the latest ``reported_at``, then the smallest loss (NaN above numbers, NULL
    last); identical repeats count once. Kept reports with a NULL loss are dropped. The reduction
    to one report per (trial, step) is combined on every mapper before the shuffle, so a trial that
    holds a third of all reports (repeats, late copies) reaches the window as one row per step.
    """
    loss = F.col("loss")
    rank = F.struct(F.col("reported_at"), loss.isNotNull().alias("has"), (~F.isnan(loss)).alias("num"),
                    (-loss).alias("neg"), loss.alias("loss"))
    kept = (reports.groupBy("trial_id", "step").agg(F.max(rank).alias("k"))
            .select("trial_id", "step", F.col("k.loss").alias("loss"))
            .where(F.col("loss").isNotNull()))
    w = Window.partitionBy("trial_id").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return kept.select("trial_id", "step", "loss", F.min("loss").over(w).alias("best_so_far"),
                       F.avg("loss").over(w).alias("running_avg"))


def objectives(curves: DataFrame) -> DataFrame:
    """A trial's objective: its smallest kept loss (NaN above numbers)."""
    return curves.groupBy("trial_id").agg(F.min("loss").alias("objective"))


# ---------------------------------------------------------------- median stopping

def completed_reach(curves: DataFrame, trials: DataFrame) -> DataFrame:
    """For completed trials: ``(experiment, step, value)`` for every step that it reaches and at which a running
    trial reports; the value is its running average at its last kept step at or before that step."""
    status = trials.select("trial_id", "experiment", "status")
    c = curves.join(status.where(F.col("status") == COMPLETED), "trial_id")
    asked = (curves.join(status.where(F.col("status") == RUNNING), "trial_id")
             .groupBy("experiment").agg(F.collect_set("step").alias("asked")))
    nxt = F.lead("step").over(Window.partitionBy("trial_id").orderBy("step"))
    return (c.withColumn("_until", F.coalesce(nxt - F.lit(1), F.col("step"))).join(asked, "experiment")
            .select("experiment", F.explode(F.filter("asked", lambda step: step.between(F.col("step"), F.col("_until")))).alias("step"),
                    F.col("running_avg").alias("value")))


def step_medians(curves: DataFrame, trials: DataFrame, min_trials: int = 2) -> DataFrame:
    """Median of the completed trials' running averages per (experiment, step) of the running trials, where at
    least ``min_trials`` completed trials reach the step."""
    return (completed_reach(curves, trials).groupBy("experiment", "step")
            .agg(F.count(F.lit(1)).alias("n"), F.median("value").alias("median"))
            .where(F.col("n") >= F.lit(min_trials)).drop("n"))


def median_stops(curves: DataFrame, trials: DataFrame, min_trials: int = 2) -> DataFrame:
    """For each running trial, the first step at which its best loss so far is strictly worse than
    the median of completed trials' running averages, and that median (NULL if never)."""
    running = trials.where(F.col("status") == RUNNING).select("experiment", "trial_id")
    mine = curves.join(running, "trial_id").select("experiment", "trial_id", "step", "best_so_far")
    hits = (mine.join(step_medians(curves, trials, min_trials), ["experiment", "step"])
            .where(F.col("best_so_far") > F.col("median"))
            .groupBy("trial_id").agg(F.min(F.struct("step", "median")).alias("first")))
    return (running.join(hits, "trial_id", "left")
            .select("experiment", "trial_id", F.col("first.step").cast("int").alias("stop_step"),
                    F.col("first.median").alias("median_at_stop")))


# ---------------------------------------------------------------- budgets and the best trial

def budget_cutoff(trials: DataFrame, curves: DataFrame, goal: float = 0.001, max_trials: int = 18,
                  max_failed: int = 3) -> DataFrame:
    """Where each experiment's search ends, counting trials in ``trial_id`` order: the first trial
    at which a completed trial has reached the goal ('goal'), the failures reach their limit
    ('failures') or the trial budget is spent ('max_trials'); else the last trial ('exhausted')."""
    t = trials.join(objectives(curves), "trial_id", "left")
    w = Window.partitionBy("experiment").orderBy("trial_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    done = F.col("status") == COMPLETED
    ranked = t.select(
        "experiment",
        F.row_number().over(Window.partitionBy("experiment").orderBy("trial_id")).alias("t"),
        F.sum(F.when(done & (F.col("objective") <= F.lit(goal)), 1).otherwise(0)).over(w).alias("goals"),
        F.sum(F.when(F.col("status") == FAILED, 1).otherwise(0)).over(w).alias("failed"),
        F.min(F.when(done, F.col("objective"))).over(w).alias("best_loss"))
    reason = (F.when(F.col("goals") > 0, F.lit("goal"))
              .when(F.col("failed") >= F.lit(max_failed), F.lit("failures"))
              .when(F.col("t") >= F.lit(max_trials), F.lit("max_trials")))
    state = F.struct("t", "reason", "failed", "best_loss")
    ends = (ranked.withColumn("reason", reason)
            .groupBy("experiment")
            .agg(F.min(F.when(F.col("reason").isNotNull(), state)).alias("stop"),
                 F.max(F.struct("t", F.lit("exhausted").alias("reason"), "failed", "best_loss")).alias("last")))
    end = F.coalesce(F.col("stop"), F.col("last"))
    return ends.select("experiment", end["t"].cast("int").alias("trials_counted"),
                       end["reason"].alias("end_reason"), end["failed"].cast("int").alias("failed"),
                       end["best_loss"].alias("best_loss"))


def best_trials(trials: DataFrame, curves: DataFrame) -> DataFrame:
    """Per experiment, the completed trial with the smallest numeric objective (ties: lowest id)."""
    t = trials.join(objectives(curves), "trial_id")
    candidates = t.where((F.col("status") == COMPLETED) & F.col("objective").isNotNull() & ~F.isnan("objective"))
    best = candidates.groupBy("experiment").agg(
        F.min(F.struct("objective", "trial_id", "lr", "momentum")).alias("b"))
    return best.select("experiment", F.col("b.trial_id").alias("trial_id"), F.col("b.lr").alias("lr"),
                       F.col("b.momentum").alias("momentum"), F.col("b.objective").alias("loss"))


# ---------------------------------------------------------------- momentum training

CLIP = 1e-15


@dataclass
class TrialState:
    """Driver-side state of one trial: its weights and velocity (intercept first)."""

    lr: float
    momentum: float
    w: list[float]
    v: list[float]
    losses: list[float] = field(default_factory=list)
    failed: bool = False


def _partial_sums(weights: np.ndarray):
    """Per-partition sums for every trial: log-loss (column 0) and gradient (columns 1..d).

    Each trial is computed with its own matrix-vector products, so its numbers do not depend on
    which other trials share the pass: a trial's loss is fixed by its own parameters, bit for bit.
    """
    trials, d = weights.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((trials, d + 1))
        for batch in batches:
            if len(batch) == 0:
                continue
            x = np.vstack(batch["x"].to_numpy())
            y = batch["y"].to_numpy(dtype="float64")
            xb = np.hstack([np.ones((len(x), 1)), x])
            with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
                for t in range(trials):
                    p = 1.0 / (1.0 + np.exp(-(xb @ weights[t])))
                    pc = np.clip(p, CLIP, 1.0 - CLIP)
                    acc[t, 0] += -(y * np.log(pc) + (1.0 - y) * np.log(1.0 - pc)).sum()
                    acc[t, 1:] += (p - y) @ xb
        yield pd.DataFrame({"position": np.arange(acc.size), "value": acc.ravel()})
    return run


class MomentumTrainer:
    """Full-batch momentum gradient descent on the mean log-loss of a logistic model, for many
    trials at once.

    Each pass computes, for every trial still in training, the log-loss and the gradient at its
    current weights: every partition runs NumPy products of its rows with each trial's weights, and
    Spark adds up the partitions' sums by position. The driver receives ``trials x (width + 2)``
    numbers, whatever the number of rows and partitions. Written as Spark expressions, the same pass
    needs hundreds of aggregate trees whose planning costs more than the data; vector products per
    batch keep a pass close to the cost of a scan. The training rows are checkpointed once so
    every pass reads the same materialised data. ``passes`` counts the passes made.
    """

    def __init__(self, rows: DataFrame, width: int, features: str = "features", label: str = "label"):
        data = rows.select(F.slice(F.col(features), 1, width).alias("x"), F.col(label).cast("double").alias("y"))
        self.spark = data.sparkSession
        checkpoint_root(self.spark)
        self.data = data.checkpoint(eager=True)
        self.width = width
        self.passes = 0
        self.n = self.data.count()
        if self.n == 0:
            raise ValueError("no training rows")
        # every trial starts from zero weights, so all share the first gradient
        zero = [0.0] * (width + 1)
        self.first_gradient = self._pass({0: TrialState(0.0, 0.0, zero, zero)})[0][1]

    def _pass(self, states: dict[int, TrialState]) -> dict[int, tuple[float, list[float]]]:
        keys = sorted(states)
        d = self.width + 1
        weights = np.array([states[t].w for t in keys], dtype="float64")
        sums = (self.data.mapInPandas(_partial_sums(weights), "position int, value double")
                .groupBy("position").agg(F.sum("value").alias("value")).collect())
        self.passes += 1
        flat = np.zeros(len(keys) * (d + 1))
        for row in sums:
            flat[row["position"]] = row["value"]
        flat = flat.reshape(len(keys), d + 1) / self.n
        return {t: (float(flat[i, 0]), [float(v) for v in flat[i, 1:]]) for i, t in enumerate(keys)}

    def train(self, trials: dict[int, tuple[float, float]], steps: int,
              on_step=None) -> dict[int, TrialState]:
        """Train every trial for up to ``steps`` steps. ``on_step(step, live_states)`` may return
        trial keys to stop early. A non-finite loss marks a trial failed after it is reported.
        Failed and stopped trials take no part in later passes."""
        states = {t: TrialState(lr, m, [0.0] * (self.width + 1), [0.0] * (self.width + 1))
                  for t, (lr, m) in trials.items()}
        live = set(states)
        grads = {t: self.first_gradient for t in states}
        for step in range(1, steps + 1):
            for t in live:
                s = states[t]
                s.v = [s.momentum * v + g for v, g in zip(s.v, grads[t])]
                s.w = [w - s.lr * v for w, v in zip(s.w, s.v)]
            results = self._pass({t: states[t] for t in live})
            for t in sorted(live):
                loss, g = results[t]
                states[t].losses.append(loss)
                grads[t] = g
                if not math.isfinite(loss):
                    states[t].failed = True
            live = {t for t in live if not states[t].failed}
            if on_step is not None and live:
                for t in on_step(step, {t: states[t] for t in sorted(live)}) or ():
                    live.discard(t)
            if not live:
                break
        return states
