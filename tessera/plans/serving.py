"""Answering raw prediction requests with the saved housing model.

Requests are parsed and validated by column expressions; rejected requests are written with their
reason to a dead-letter dataset, and valid ones become one row per instance, scored by a projection
over the model's coefficients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import work_dir
from tessera.functions.requests import parse_request
from tessera.operators import models
from tessera.operators.drift import distance, summaries
from tessera.plans.housing import WIDTH, Run, prepared_rows, trained_run, training_rows
from tessera.sources.tables import read_table


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predict_requests")


def parse_requests(requests: DataFrame) -> DataFrame:
    """``request_id``, ``received_at``, ``instances`` (NULL if rejected) and ``reason``."""
    parsed = parse_request("body", WIDTH)
    return requests.select("request_id", "received_at", parsed["instances"].alias("instances"),
                           parsed["reason"].alias("reason"))


def instance_rows(parsed: DataFrame) -> DataFrame:
    """One row per instance of each valid request, with its zero-based position."""
    return (parsed.where(F.col("reason").isNull())
            .select("request_id", F.posexplode("instances").alias("instance_index", "features"))
            .withColumn("instance_index", F.col("instance_index").cast("int")))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")


def json_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of every valid request; rejected requests go to a dead-letter dataset."""
    parsed = parse_requests(predict_requests(spark, data_dir))
    rejected_rows(parsed).write.parquet(f"{work_dir(spark, 'rejected_requests')}")
    return instance_rows(parsed)


JSON_INSTANCES_SQL = """
WITH r AS (
  SELECT request_id, body FROM predict_requests
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.instances') = 'ARRAY' AND json_array_length(body, '$.instances') > 0
), i AS (
  SELECT request_id, k, json_extract(body, '$.instances[' || k || ']') AS inst
  FROM (SELECT request_id, body, unnest(range(CAST(json_array_length(body, '$.instances') AS BIGINT))) AS k FROM r)
), checked AS (
  SELECT request_id, k, inst,
         json_type(inst) = 'ARRAY' AND json_array_length(inst) = 8
         AND list_bool_and(list_transform(range(8),
               lambda j: json_type(inst, '$[' || j || ']') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) AS ok
  FROM i
), good AS (
  SELECT request_id FROM checked GROUP BY request_id HAVING bool_and(ok)
)
SELECT c.request_id, CAST(c.k AS INTEGER) AS instance_index, CAST(c.inst AS DOUBLE[]) AS features
FROM checked c JOIN good g ON g.request_id = c.request_id
"""


def score_instances(instances: DataFrame, intercept: float, weights: list[float]) -> DataFrame:
    scores, prediction = models.score_columns("features", intercept, weights)
    return instances.select("request_id", "instance_index", scores.alias("scores"), prediction.alias("prediction"))


def served_model(spark: SparkSession, data_dir: str, run: str | None) -> tuple[float, list[float]]:
    """Intercept and weights saved by the named run; without a name, a new run is trained first."""
    trained = Run.named(spark, run) if run else trained_run(spark, data_dir, "serving")
    return models.coefficients(models.load_model(trained.model_path))


def inference_request_scoring(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Class scores and predictions for every instance of every valid request, from the housing model
    that the named ``run`` saved; instances are used as given, without capping. Rejected requests go to
    a dead-letter dataset.

    With ``run``, nothing is trained and no training rows are read; a run without a model is an error.
    Without it, a new run is trained first."""
    b, w = served_model(spark, data_dir, run)
    parsed = parse_requests(predict_requests(spark, data_dir))
    rejected_rows(parsed).write.parquet(work_dir(spark, "rejected_requests"))
    return score_instances(instance_rows(parsed), b, w)


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature slot of the requests' instances has drifted from the model's training rows.

    ``distance`` is 0 for equal distributions and 1 for disjoint ones, within 0.003 of the exact value
    (see ``operators.drift``), and NULL if a side has no values. Rejected requests don't count.
    """
    slots = [(place, F.get("features", F.lit(place))) for place in range(WIDTH)]
    trained = summaries(training_rows(prepared_rows(spark, data_dir)), slots, "slot")
    asked = summaries(instance_rows(parse_requests(predict_requests(spark, data_dir))), slots, "slot")
    return (trained.withColumnsRenamed({"values": "training_values", "quantiles": "trained"})
            .join(asked.withColumnsRenamed({"values": "request_values", "quantiles": "asked"}), "slot")
            .select("slot", "training_values", "request_values", distance(F.col("trained"), F.col("asked")).alias("distance")))
