"""Shared pieces of the streaming jobs: file sources, idempotent micro-batch sinks and running a
query until the available input is consumed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.tables import check_schema


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over Parquet files under ``path`` (a folder or a glob), read with a declared
    schema after checking the files' own schema against it."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def overwrite_epoch(batch: DataFrame, path: str, epoch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write a micro-batch into its own ``batch=<epoch>`` partitions, replacing only those.

    A micro-batch replayed after a failure carries the same rows and the same epoch, so it
    replaces its earlier, possibly partial, output: every input row lands exactly once.
    """
    (batch.withColumn("batch", F.lit(epoch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch").parquet(path))


def read_epochs(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """What ``overwrite_epoch`` wrote; no rows if no micro-batch has had any."""
    nothing = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*nothing.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run a block with one session setting changed."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[int]:
    """Start a stateful query inside this block to give its state store ``partitions`` partitions
    (default: the cluster's default parallelism).

    A stateful query takes its state partition count from the session when it first starts and keeps
    it in its checkpoint; the query runs on its own copy of the session, so the caller's setting is
    restored as soon as the query has started.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    with setting(spark, SHUFFLE_PARTITIONS, str(n)):
        yield n


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def latest_epoch_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the highest ``batch`` per key."""
    top = df.groupBy(*key).agg(F.max("batch").alias("batch"))
    return df.join(top, [*key, "batch"]).drop("batch")
