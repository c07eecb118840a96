"""Step artifacts: named datasets a workflow step stores for later steps of the same run.

An artifact lives at ``root/run/step/name`` as Parquet (or CSV for small side files), so any later
step, in this process or another, can read it by run, step and name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ArtifactStore:
    spark: SparkSession
    root: str
    run: str

    def path(self, step: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.run}/{step}/{name}"

    def save(self, step: str, name: str, df: DataFrame) -> str:
        """Store a dataset as an artifact; each name is written once per run and step."""
        path = self.path(step, name)
        df.write.parquet(path)
        return path

    def load(self, step: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(step, name))

    def save_csv(self, step: str, name: str, df: DataFrame) -> str:
        """Store a small table as one CSV file with a header line and no index column."""
        path = self.path(step, name)
        df.coalesce(1).write.option("header", True).csv(path)
        return path

    def load_csv(self, step: str, name: str) -> DataFrame:
        return self.spark.read.option("header", True).option("inferSchema", True).csv(self.path(step, name))
