"""Median early stopping decided while loss reports stream in late and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import table_path, work_dir
from tessera.operators.tuning import RUNNING, loss_curves, median_stops
from tessera.sources.tables import TRIAL_METRICS, read_table, stream_glob
from tessera.streaming.common import (latest_epoch_rows, overwrite_epoch, parquet_stream, run_available,
                                      state_partitions)

def start_early_stopping(spark: SparkSession, source: str, trials: DataFrame, out: str, checkpoint: str,
                         min_trials: int = 2, max_files_per_trigger: int | None = None):
    """Publish fresh stop decisions for the experiments that each micro-batch touches.

    An experiment's different reports are the state of its key. A micro-batch adds its own, dropping repeats before
    the shuffle, and gets back the state of the experiments it touched, nothing else; the batch rule is then applied
    to these. Decisions are written under the number of the micro-batch, and the newest one of a trial counts, so a
    replay changes nothing. An experiment is bounded by its trials and steps, which fit into one row of state.
    """
    reports = parquet_stream(spark, source, TRIAL_METRICS, max_files_per_trigger)
    owners = trials.select("trial_id", "experiment")
    known = (reports.join(owners, "trial_id").groupBy("experiment")
             .agg(F.collect_set(F.struct("trial_id", "step", "loss", "reported_at")).alias("reports")))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            scope = trials.join(batch.select("experiment"), "experiment")
            curves = loss_curves(batch.select(F.inline("reports")))
            overwrite_epoch(median_stops(curves, scope, min_trials), f"{out}/decisions", epoch_id)
        finally:
            batch.unpersist()

    with state_partitions(spark):
        return (known.writeStream.outputMode("update").foreachBatch(sink)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_decisions(spark: SparkSession, out: str, trials: DataFrame) -> DataFrame:
    """Current decision of every running trial (NULL stop for trials without reports)."""
    running = trials.where(F.col("status") == RUNNING).select("experiment", "trial_id")
    try:
        latest = latest_epoch_rows(spark.read.parquet(f"{out}/decisions"), ["trial_id"]).drop("experiment")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return running.select("experiment", "trial_id", F.lit(None).cast("int").alias("stop_step"),
                              F.lit(None).cast("double").alias("median_at_stop"))
    return running.join(latest, "trial_id", "left").select("experiment", "trial_id", "stop_step", "median_at_stop")


def stream_trial_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop decisions from loss reports read as a stream, with the trial log as a static table."""
    base = work_dir(spark, "stream_stopping")
    trials = read_table(spark, data_dir, "trials")
    run_available(start_early_stopping(spark, stream_glob(table_path(data_dir, "trial_metrics")), trials,
                                       f"{base}/out", f"{base}/checkpoint"))
    return read_decisions(spark, f"{base}/out", trials)
