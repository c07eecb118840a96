"""Hyperparameter search jobs over the trial log (``trials``, ``trial_metrics``) and the housing
training data."""

from __future__ import annotations

import statistics

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.tuning import (COMPLETED, FAILED, RUNNING, STOPPED, MomentumTrainer,
                                      absent_experiment, best_trials, budget_cutoff, draw_trials,
                                      loss_curves, median_stops)
from tessera.plans.housing import HOUSING_PREPROCESSING_SQL, WIDTH, prepared_rows, training_rows
from tessera.sources.tables import read_table

NEW_EXPERIMENT = "median-stop-2"
TRIAL_COUNT = 18
SEED = "7"
SPACE = {"lr": (0.01, 0.3), "momentum": (0.5, 0.9)}
STEPS = 10
PARALLEL = 2
GOAL = 0.001
MAX_FAILED = 3
MIN_TRIALS = 2


def trials_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trials")


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_metrics")


def trial_loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """One kept report per trial and step with the running best and running average loss."""
    return loss_curves(reports(spark, data_dir))


_KEPT_SQL = """
kept AS (
  SELECT trial_id, step, loss FROM (
    SELECT trial_id, step, loss,
           row_number() OVER (PARTITION BY trial_id, step ORDER BY reported_at DESC, loss ASC NULLS LAST) AS k
    FROM trial_metrics) WHERE k = 1 AND loss IS NOT NULL
), curves AS (
  SELECT trial_id, step, loss,
         min(loss) OVER (PARTITION BY trial_id ORDER BY step ROWS UNBOUNDED PRECEDING) AS best_so_far,
         avg(loss) OVER (PARTITION BY trial_id ORDER BY step ROWS UNBOUNDED PRECEDING) AS running_avg
  FROM kept
)"""

TRIAL_LOSS_CURVES_SQL = f"WITH {_KEPT_SQL} SELECT trial_id, step, loss, best_so_far, running_avg FROM curves"


def median_stop_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every running trial: the first step at which it trails the completed trials' median."""
    return median_stops(trial_loss_curves(spark, data_dir), trials_log(spark, data_dir), MIN_TRIALS)


MEDIAN_STOP_DECISIONS_SQL = f"""
WITH {_KEPT_SQL},
done AS (
  SELECT c.*, t.experiment,
         coalesce(lead(c.step) OVER (PARTITION BY c.trial_id ORDER BY c.step) - 1, c.step) AS until
  FROM curves c JOIN trials t ON t.trial_id = c.trial_id WHERE t.status = 'completed'
), reach AS (
  SELECT experiment, unnest(range(step, until + 1)) AS step, running_avg AS value FROM done
), med AS (
  SELECT experiment, step, quantile_cont(value, 0.5) AS median FROM reach
  GROUP BY experiment, step HAVING count(*) >= 2
), hit AS (
  SELECT c.trial_id, min(c.step) AS stop_step FROM curves c
  JOIN trials t ON t.trial_id = c.trial_id AND t.status = 'running'
  JOIN med m ON m.experiment = t.experiment AND m.step = c.step
  WHERE c.best_so_far > m.median GROUP BY c.trial_id
)
SELECT t.experiment, t.trial_id, CAST(h.stop_step AS INTEGER) AS stop_step, m.median AS median_at_stop
FROM trials t LEFT JOIN hit h ON h.trial_id = t.trial_id
LEFT JOIN med m ON m.experiment = t.experiment AND m.step = h.stop_step
WHERE t.status = 'running'
"""


def search_budget_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each experiment's search ends: goal, failures, trial budget, or exhausted."""
    return budget_cutoff(trials_log(spark, data_dir), trial_loss_curves(spark, data_dir),
                         goal=GOAL, max_trials=TRIAL_COUNT, max_failed=MAX_FAILED)


SEARCH_BUDGET_CUTOFF_SQL = f"""
WITH {_KEPT_SQL},
obj AS (SELECT trial_id, min(loss) AS objective FROM curves GROUP BY trial_id),
ranked AS (
  SELECT t.experiment, row_number() OVER w AS t,
         sum(CASE WHEN t.status = 'completed' AND o.objective <= 0.001 THEN 1 ELSE 0 END) OVER w AS goals,
         sum(CASE WHEN t.status = 'failed' THEN 1 ELSE 0 END) OVER w AS failed,
         min(CASE WHEN t.status = 'completed' THEN o.objective END) OVER w AS best_loss
  FROM trials t LEFT JOIN obj o ON o.trial_id = t.trial_id
  WINDOW w AS (PARTITION BY t.experiment ORDER BY t.trial_id ROWS UNBOUNDED PRECEDING)
), flagged AS (
  SELECT *, CASE WHEN goals > 0 THEN 'goal' WHEN failed >= 3 THEN 'failures'
                 WHEN t >= 18 THEN 'max_trials' END AS reason,
         max(t) OVER (PARTITION BY experiment) AS last_t
  FROM ranked
), firsts AS (
  SELECT experiment, min(CASE WHEN reason IS NOT NULL THEN t END) AS stop_t, max(last_t) AS last_t
  FROM flagged GROUP BY experiment
)
SELECT f.experiment, CAST(f.t AS INTEGER) AS trials_counted, coalesce(f.reason, 'exhausted') AS end_reason,
       CAST(f.failed AS INTEGER) AS failed, f.best_loss
FROM flagged f JOIN firsts x ON x.experiment = f.experiment AND f.t = coalesce(x.stop_t, x.last_t)
"""


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters and objective of each experiment's best completed trial."""
    return best_trials(trials_log(spark, data_dir), trial_loss_curves(spark, data_dir))


BEST_TRIAL_SQL = f"""
WITH {_KEPT_SQL},
obj AS (SELECT trial_id, min(loss) AS objective FROM curves GROUP BY trial_id),
cand AS (
  SELECT t.experiment, t.trial_id, t.lr, t.momentum, o.objective,
         row_number() OVER (PARTITION BY t.experiment ORDER BY o.objective, t.trial_id) AS k
  FROM trials t JOIN obj o ON o.trial_id = t.trial_id
  WHERE t.status = 'completed' AND o.objective IS NOT NULL AND NOT isnan(o.objective)
)
SELECT experiment, trial_id, lr, momentum, objective AS loss FROM cand WHERE k = 1
"""


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: trials by status, kept loss reports and the best completed trial."""
    trials = trials_log(spark, data_dir)
    curves = trial_loss_curves(spark, data_dir)
    counts = trials.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(F.col("status") == COMPLETED).alias("completed"),
        F.count_if(F.col("status") == RUNNING).alias("running"),
        F.count_if(F.col("status") == FAILED).alias("failed"))
    n_reports = (curves.join(trials.select("trial_id", "experiment"), "trial_id")
                 .groupBy("experiment").agg(F.count(F.lit(1)).alias("reports")))
    best = best_trials(trials, curves).select("experiment", F.col("trial_id").alias("best_trial_id"),
                                              F.col("loss").alias("best_loss"))
    return (counts.join(n_reports, "experiment", "left").join(best, "experiment", "left")
            .select("experiment", "trials", "completed", "running", "failed",
                    F.coalesce("reports", F.lit(0).cast("bigint")).alias("reports"), "best_trial_id", "best_loss"))


EXPERIMENT_SUMMARY_SQL = f"""
WITH {_KEPT_SQL},
counts AS (
  SELECT experiment, count(*) AS trials, count(*) FILTER (WHERE status = 'completed') AS completed,
         count(*) FILTER (WHERE status = 'running') AS running, count(*) FILTER (WHERE status = 'failed') AS failed
  FROM trials GROUP BY experiment
), reps AS (
  SELECT t.experiment, count(*) AS reports FROM curves c JOIN trials t ON t.trial_id = c.trial_id GROUP BY t.experiment
), best AS ({BEST_TRIAL_SQL})
SELECT c.experiment, c.trials, c.completed, c.running, c.failed, coalesce(r.reports, 0) AS reports,
       b.trial_id AS best_trial_id, b.loss AS best_loss
FROM counts c LEFT JOIN reps r ON r.experiment = c.experiment LEFT JOIN best b ON b.experiment = c.experiment
"""


SCHEDULES = (1, PARALLEL, TRIAL_COUNT)


def trial_resource_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passes over the training data and rows scanned per experiment, for trials one by one, in pairs or all at once.

    A trial's length is its last reported step. Trials run in groups, in the order of their ids; one pass serves
    a step of every trial of the group, so a group needs as many passes as its longest trial. The trial steps
    are the same in every schedule.
    """
    trials = trials_log(spark, data_dir).select("experiment", "trial_id")
    lengths = reports(spark, data_dir).groupBy("trial_id").agg(F.max("step").alias("length"))
    turn = F.row_number().over(Window.partitionBy("experiment").orderBy("trial_id")) - 1
    placed = trials.join(lengths, "trial_id", "left").select(
        "experiment", turn.alias("turn"), F.greatest("length", F.lit(0)).cast("long").alias("length"))
    groups = (placed.withColumn("parallel_trials", F.explode(F.array(*map(F.lit, SCHEDULES))))
              .groupBy("experiment", "parallel_trials", F.floor(F.col("turn") / F.col("parallel_trials")))
              .agg(F.sum("length").alias("steps"), F.max("length").alias("passes")))
    rows = training_rows(prepared_rows(spark, data_dir)).count()
    return (groups.groupBy("experiment", "parallel_trials").agg(F.sum("steps").alias("trial_steps"), F.sum("passes").alias("passes"))
            .withColumn("rows_scanned", F.col("passes") * rows))


TRIAL_RESOURCE_REPORT_SQL = f"""
WITH placed AS (
  SELECT t.experiment, row_number() OVER (PARTITION BY t.experiment ORDER BY t.trial_id) - 1 AS turn,
         greatest(coalesce(max(m.step), 0), 0) AS length
  FROM trials t LEFT JOIN trial_metrics m ON m.trial_id = t.trial_id GROUP BY t.experiment, t.trial_id
), grouped AS (
  SELECT experiment, parallel_trials, sum(length) AS steps, max(length) AS passes
  FROM placed, (SELECT unnest({list(SCHEDULES)}) AS parallel_trials) GROUP BY experiment, parallel_trials, turn // parallel_trials
), training AS (
  SELECT count(*) AS rows FROM ({HOUSING_PREPROCESSING_SQL})
  WHERE split = 'train' AND label IS NOT NULL AND len(features) = 8
    AND len(list_filter(features, lambda x: x IS NOT NULL AND NOT isnan(x))) = 8
)
SELECT experiment, parallel_trials, CAST(sum(steps) AS BIGINT) AS trial_steps, CAST(sum(passes) AS BIGINT) AS passes,
       CAST(sum(passes) * any_value(rows) AS BIGINT) AS rows_scanned
FROM grouped, training GROUP BY experiment, parallel_trials
"""


def random_trials(spark: SparkSession, data_dir: str, experiment: str = NEW_EXPERIMENT,
                  seed: str = SEED) -> DataFrame:
    """The trials of a new random search, unless the experiment name is already in the log."""
    keys = spark.range(1, TRIAL_COUNT + 1).select(F.col("id").alias("trial_number"))
    draws = draw_trials(keys, experiment, seed, SPACE)
    return absent_experiment(draws, trials_log(spark, data_dir), experiment) \
        .select("experiment", "trial_number", "lr", "momentum")


def _trainer(spark: SparkSession, data_dir: str) -> MomentumTrainer:
    return MomentumTrainer(training_rows(prepared_rows(spark, data_dir)), WIDTH)


def trial_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the housing classifier once per drawn trial with its learning rate and momentum,
    reporting the mean log-loss after every step; all trials share each pass over the data."""
    drawn = {r.trial_number: (r.lr, r.momentum) for r in random_trials(spark, data_dir).collect()}
    if not drawn:
        return spark.createDataFrame([], "trial_number int, lr double, momentum double, step int, loss double, failed boolean")
    states = _trainer(spark, data_dir).train(drawn, STEPS)
    rows = [(t, s.lr, s.momentum, i + 1, float(loss), bool(s.failed and i == len(s.losses) - 1))
            for t, s in sorted(states.items()) for i, loss in enumerate(s.losses)]
    return spark.createDataFrame(rows, "trial_number int, lr double, momentum double, step int, loss double, failed boolean")


def _running_avgs(losses: list[float]) -> list[float]:
    out, total = [], 0.0
    for i, x in enumerate(losses):
        total += x
        out.append(total / (i + 1))
    return out


def search_in_waves(trainer: MomentumTrainer, drawn: list[tuple[int, float, float]], steps: int = STEPS,
                    parallel: int = PARALLEL, min_trials: int = MIN_TRIALS, goal: float = GOAL,
                    max_failed: int = MAX_FAILED) -> list[tuple]:
    """Train ``(trial, lr, momentum)`` draws ``parallel`` at a time, in order.

    After each step, a trial stops if its best loss trails the median of the completed trials' running
    averages (from earlier waves, with at least ``min_trials`` of them reaching the step). A non-finite
    loss fails it; otherwise it completes. No wave starts after a completed trial has reached the goal
    or ``max_failed`` trials have failed. Returns ``(trial, lr, momentum, status, steps, last loss,
    best loss)`` per trial that ran.
    """
    averages: list[list[float]] = []
    results: list[tuple] = []
    failures, goal_hit = 0, False
    for first in range(0, len(drawn), parallel):
        if goal_hit or failures >= max_failed:
            break
        stopped: set[int] = set()

        def laggards(step: int, live: dict, stopped: set[int] = stopped) -> set[int]:
            reach = [a[step - 1] for a in averages if len(a) >= step]
            if len(reach) >= min_trials:
                stopped.update(t for t, s in live.items() if min(s.losses) > statistics.median(reach))
            return stopped

        wave = {t: (lr, m) for t, lr, m in drawn[first:first + parallel]}
        for t, s in trainer.train(wave, steps, on_step=laggards).items():
            status = FAILED if s.failed else STOPPED if t in stopped else COMPLETED
            results.append((t, s.lr, s.momentum, status, len(s.losses), float(s.losses[-1]), float(min(s.losses))))
            failures += status == FAILED
            if status == COMPLETED:
                averages.append(_running_avgs(s.losses))
                goal_hit = goal_hit or min(s.losses) <= goal
    return results


def median_stop_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole search: draw 18 trials, run them two at a time with median early stopping against
    the completed trials, stop on the goal, 3 failures or the budget, and mark the best trial.

    The two trials of a wave share each pass over the data; stopped trials leave the passes at once
    (see ``search_in_waves``). One row per trial that ran: its parameters, final status ('completed', 'stopped', 'failed'),
    steps run, last and best loss, and whether it is the best completed trial.
    """
    keys = spark.range(1, TRIAL_COUNT + 1).select(F.col("id").alias("trial_number"))
    drawn = sorted((r.trial_number, r.lr, r.momentum)
                   for r in draw_trials(keys, "median-stop", SEED, SPACE).collect())
    results = search_in_waves(_trainer(spark, data_dir), drawn)
    done = [r for r in results if r[3] == COMPLETED]
    best = min(done, key=lambda r: (r[6], r[0]))[0] if done else None
    rows = [r + (r[0] == best,) for r in results]
    return spark.createDataFrame(
        rows, "trial_number int, lr double, momentum double, status string, steps int, "
              "final_loss double, best_loss double, best boolean")
