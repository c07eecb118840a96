"""Prediction requests scored as they arrive, with a dead-letter output for unreadable requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.context import table_path, work_dir
from tessera.plans.serving import instance_rows, parse_requests, rejected_rows, score_instances, served_model
from tessera.sources.tables import PREDICT_REQUESTS, stream_glob
from tessera.streaming.common import overwrite_epoch, parquet_stream, read_epochs, run_available


def start_scoring(spark: SparkSession, source: str, out: str, checkpoint: str, intercept: float,
                  weights: list[float], max_files_per_trigger: int | None = None):
    """Score every instance of each valid request into ``out/scored`` and write each invalid
    request to ``out/dead_letter``, once per micro-batch epoch."""
    parsed = parse_requests(parquet_stream(spark, source, PREDICT_REQUESTS, max_files_per_trigger))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            overwrite_epoch(score_instances(instance_rows(batch), intercept, weights), f"{out}/scored", epoch_id)
            overwrite_epoch(rejected_rows(batch), f"{out}/dead_letter", epoch_id)
        finally:
            batch.unpersist()

    return (parsed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


SCORED = "request_id long, instance_index int, scores array<double>, prediction int"


def read_scored(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, f"{out}/scored", SCORED)


def stream_request_scoring(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Requests read as a stream and scored by the housing model of the named run, or of a new one."""
    b, w = served_model(spark, data_dir, run)
    base = work_dir(spark, "stream_serving")
    out = f"{base}/responses"
    run_available(start_scoring(spark, stream_glob(table_path(data_dir, "predict_requests")), out,
                                f"{base}/checkpoint", b, w))
    return read_scored(spark, out)
