"""The calculation step run for every submitted request, and the same step as a user's typed
Python function applied through Arrow batches."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import calc_step
from tessera.functions.udf import typed_step
from tessera.sources.tables import read_table

OFFSET = 4.0


def calc_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "calc_requests")


def calc_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every run: floored quotient and remainder of ``a + 4`` by ``b``, and the quotient plus
    ``c``. The arguments are the run's parameters; nothing depends on the clock or randomness."""
    out = calc_step(F.col("a"), F.col("b"), F.col("c"), OFFSET)
    return calc_requests(spark, data_dir).select("run_id", out["quotient"].alias("quotient"),
                                                 out["remainder"].alias("remainder"), out["result"].alias("result"))


def calc_run(spark: SparkSession, a: float = 1.0, b: float = 7.0, c: float = 17.0) -> DataFrame:
    """One run of the calculation step with explicit parameters (defaults 1, 7, 17 give 0, 5, 17)."""
    out = calc_step(F.lit(float(a)), F.lit(float(b)), F.lit(float(c)), OFFSET)
    return spark.range(1).select(out["quotient"].alias("quotient"), out["remainder"].alias("remainder"),
                                 out["result"].alias("result"))


CALC_WORKFLOW_SQL = """
WITH t AS (SELECT run_id, a + 4 AS x, b, c FROM calc_requests),
r AS (
  SELECT run_id, x, b, c,
         CASE WHEN x IS NULL OR b IS NULL OR b = 0 THEN NULL
              WHEN isnan(x) OR isnan(b) THEN CAST('NaN' AS DOUBLE)
              WHEN (x % b) = 0 THEN CASE WHEN b < 0 THEN CAST('-0.0' AS DOUBLE) ELSE 0.0 END
              WHEN ((x % b) < 0) <> (b < 0) THEN (x % b) + b
              ELSE (x % b) END AS remainder
  FROM t
), q AS (
  SELECT run_id, c, remainder,
         CASE WHEN remainder IS NULL THEN NULL
              WHEN isnan(remainder) THEN remainder
              ELSE round_even((x - remainder) / b, 0) END AS quotient
  FROM r
)
SELECT run_id, quotient, remainder, quotient + c AS result FROM q
"""


def _divmod_step(a, b, c):
    """The user's step: floored quotient and remainder of ``a + 4`` by ``b``, and quotient plus ``c``."""
    with np.errstate(divide="ignore", invalid="ignore"):
        quotient, remainder = np.divmod(a + OFFSET, b)
    undefined = b == 0
    quotient = np.where(undefined, np.nan, quotient)
    remainder = np.where(undefined, np.nan, remainder)
    return {"quotient": quotient, "remainder": remainder, "result": quotient + c}


def python_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calculation step written as a typed NumPy function with three named outputs, applied to
    every run through an Arrow-batched pandas UDF. A NULL argument or a zero divisor gives NULL."""
    step = typed_step(_divmod_step, inputs=("a", "b", "c"),
                      outputs={"quotient": "double", "remainder": "double", "result": "double"})
    rows = calc_requests(spark, data_dir)
    out = step(F.col("a"), F.col("b"), F.col("c"))
    undefined = F.col("a").isNull() | F.col("b").isNull() | (F.col("b") == F.lit(0.0))
    # pandas reads NaN as a missing value on the way back to Arrow, so NaN inputs are answered here
    nan_in = F.isnan("a") | F.isnan("b")
    nan = F.lit(float("nan"))
    q = F.when(~undefined, F.when(nan_in, nan).otherwise(out["quotient"]))
    r = F.when(~undefined, F.when(nan_in, nan).otherwise(out["remainder"]))
    return rows.select("run_id", q.alias("quotient"), r.alias("remainder"), (q + F.col("c")).alias("result"))
