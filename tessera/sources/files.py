"""File datasets on a shared file system or an S3-compatible object store.

Object-store locations are built from a bucket and a key. The store's root comes from the session
setting ``tessera.objectStore.root`` (for example ``s3a://``); its endpoint and credentials come from
the ``spark.hadoop.fs.s3a.*`` settings of the deployment, never from code. Without the setting a
folder under the job's work folder stands in for the store, which keeps the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_ROOT_SETTING = "tessera.objectStore.root"


def object_uri(spark: SparkSession, bucket: str, key: str, stand_in: str | None = None) -> str:
    """URI of ``key`` in ``bucket`` on the configured store, or under ``stand_in`` without one."""
    root = spark.conf.get(STORE_ROOT_SETTING, None)
    if root:
        return f"{root.rstrip('/')}/{bucket}/{key.lstrip('/')}" if not root.endswith("://") \
            else f"{root}{bucket}/{key.lstrip('/')}"
    if stand_in is None:
        raise RuntimeError(f"set {STORE_ROOT_SETTING} or give a stand-in folder")
    return f"{stand_in.rstrip('/')}/{bucket}/{key.lstrip('/')}"


def write_parquet(df: DataFrame, uri: str, mode: str = "errorifexists") -> None:
    """Parquet at ``uri``; pass ``mode="overwrite"`` only for a location the caller made itself."""
    df.write.mode(mode).parquet(uri)


def write_csv(df: DataFrame, uri: str, mode: str = "errorifexists") -> None:
    """CSV with a header line; Spark writes no index column."""
    df.write.mode(mode).option("header", True).csv(uri)


def read_csv(spark: SparkSession, uri: str, schema: str | None = None) -> DataFrame:
    """CSV with a header; types are inferred unless a schema is given.

    Inference reads the data an extra time; pass a schema for large inputs.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(uri)
