"""Run metrics: named scalar values and labelled matrices, appended to a long table.

Values are computed by Spark and appended directly; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

METRIC_COLUMNS = ["run", "step", "name", "value"]


class MetricsLog:
    """Append-only metrics of one run, stored as Parquet under ``path``."""

    def __init__(self, spark: SparkSession, path: str, run: str):
        self.spark, self.path, self.run = spark, path.rstrip("/"), run

    def log(self, step: str, values: DataFrame, name: str = "name", value: str = "value") -> None:
        """Append rows of ``(name, value)`` for ``step``."""
        (values.select(F.lit(self.run).alias("run"), F.lit(step).alias("step"),
                       F.col(name).cast("string").alias("name"), F.col(value).cast("double").alias("value"))
         .write.mode("append").parquet(f"{self.path}/scalars"))

    def log_scalar(self, step: str, name: str, source: DataFrame, measure: Column) -> None:
        """Append one metric computed as an aggregate of ``source``."""
        self.log(step, source.agg(measure.alias("value")).withColumn("name", F.lit(name)))

    def log_matrix(self, step: str, name: str, cells: DataFrame, row: str, col: str, value: str,
                   labels: list[str]) -> None:
        """Append a labelled matrix as ``(row_label, col_label, value)`` cells."""
        (cells.select(F.lit(self.run).alias("run"), F.lit(step).alias("step"), F.lit(name).alias("name"),
                      F.col(row).cast("string").alias("row_label"), F.col(col).cast("string").alias("col_label"),
                      F.col(value).cast("double").alias("value"))
         .where(F.col("row_label").isin(labels) & F.col("col_label").isin(labels))
         .write.mode("append").parquet(f"{self.path}/matrices"))

    def scalars(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/scalars")

    def matrices(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/matrices")
