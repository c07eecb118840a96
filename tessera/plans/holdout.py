"""Evaluation of stored class scores on held-out rows (``scored_holdout``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.arrays import first_argmax
from tessera.operators.models import accuracy_and_loss, confusion_cells
from tessera.sources.tables import read_table


def scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_holdout")


def array_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class: zero-based position of the first largest score of each row."""
    return scored_holdout(spark, data_dir).select("row_id", first_argmax("scores").alias("predicted"))


ARRAY_ARGMAX_SQL = """
SELECT row_id,
       CASE WHEN list_max(scores) IS NULL THEN NULL
            ELSE CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) END AS predicted
FROM scored_holdout
"""


def holdout_accuracy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and mean clipped cross-entropy of the stored scores against the labels."""
    return accuracy_and_loss(scored_holdout(spark, data_dir))


HOLDOUT_ACCURACY_LOSS_SQL = """
WITH u AS (
  SELECT label, scores[label + 1] AS p,
         CASE WHEN list_max(scores) IS NULL THEN NULL ELSE list_position(scores, list_max(scores)) - 1 END AS pred
  FROM scored_holdout
  WHERE label IS NOT NULL AND scores IS NOT NULL AND len(scores) >= label + 1
)
SELECT COUNT(*) AS rows,
       AVG(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       AVG(-ln(least(greatest(p, 1e-15), 1 - 1e-15))) AS loss
FROM u
"""


def holdout_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (actual, predicted) class pair, all four cells present."""
    return confusion_cells(scored_holdout(spark, data_dir))


HOLDOUT_CONFUSION_MATRIX_SQL = """
WITH u AS (
  SELECT label, list_position(scores, list_max(scores)) - 1 AS pred
  FROM scored_holdout WHERE label IS NOT NULL AND scores IS NOT NULL AND len(scores) > 0
), g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(a, p))
SELECT g.a AS actual, g.p AS predicted, COUNT(u.label) AS n
FROM g LEFT JOIN u ON u.label = g.a AND u.pred = g.p
GROUP BY g.a, g.p
"""
