"""Profiles of the feature source: distinct drivers per day, heavy hitters, numbered random rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import utc_date
from tessera.functions.random import keyed_uniform
from tessera.operators.numbering import with_row_numbers
from tessera.operators.stats import describe_columns
from tessera.plans.features import driver_stats

DISTINCT_RSD = 0.01
HEAVY_SHARE = 0.03
RANDOM_SEED = "42"


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct drivers per UTC day (HyperLogLog++, about 1% standard error).

    Each mapper keeps one small register array per day and only those are shuffled, so the cost
    does not grow with the number of distinct drivers.
    """
    rows = driver_stats(spark, data_dir).where(F.col("driver_id").isNotNull() & F.col("event_timestamp").isNotNull())
    return (rows.groupBy(utc_date("event_timestamp").alias("event_date"))
            .agg(F.approx_count_distinct("driver_id", DISTINCT_RSD).cast("double").alias("approx_drivers")))


def approx_top_drivers(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Drivers holding more than ``share`` of the rows (default 3%, between the 1% floor and the
    5% must-report line), with their row counts.

    Per-driver counts are combined on every mapper before the shuffle, so a driver holding a third
    of all rows costs one partial count per task; the counts are exact, which is within any
    approximation bound. The total is a one-row aggregate joined back by broadcast.
    """
    rows = driver_stats(spark, data_dir).where(F.col("driver_id").isNotNull())
    counts = rows.groupBy("driver_id").agg(F.count(F.lit(1)).alias("n"))
    total = rows.agg(F.count(F.lit(1)).alias("total")).withColumn("_one", F.lit(1))
    return (counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .where(F.col("n") > F.col("total") * F.lit(share))
            .select("driver_id", F.col("n").cast("double").alias("approx_rows")))


def random_range_describe(spark: SparkSession, data_dir: str, seed: str = RANDOM_SEED) -> DataFrame:
    """Number every feature row 0 to n - 1, add a keyed uniform random column, and summarise both."""
    numbered = with_row_numbers(driver_stats(spark, data_dir).select(F.lit(1).alias("_x")), "id")
    values = numbered.select("id", keyed_uniform(seed, "id").alias("random_value"))
    return describe_columns(values, [("id", F.col("id")), ("random_value", F.col("random_value"))])
