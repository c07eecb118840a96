"""Typed column summaries and two-copy consistency checks, each computed in one aggregate pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def describe_columns(df: DataFrame, columns: list[tuple[str, Column]], label: str = "column",
                     label_type: str = "string") -> DataFrame:
    """One row per ``(name, expression)``: count of non-NULL values, mean, sample standard deviation
    (NULL below two values), minimum and maximum, as typed numbers.

    Unlike ``DataFrame.describe``, which returns strings, the values stay numeric, and all columns
    are summarised by a single aggregate with map-side partial results.
    """
    aggs = []
    for i, (_, c) in enumerate(columns):
        aggs += [F.count(c).alias(f"c{i}"), F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}"),
                 F.min(c).cast("double").alias(f"lo{i}"), F.max(c).cast("double").alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(name).cast(label_type).alias(label), F.col(f"c{i}").alias("count"),
                     F.col(f"m{i}").cast("double").alias("mean"), F.col(f"s{i}").alias("stddev"),
                     F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
            for i, (name, _) in enumerate(columns)]
    return one.select(F.inline(F.array(*rows)))


def count_consistency(first: DataFrame, second: DataFrame, predicate: Column,
                      names: tuple[str, str] = ("first", "second")) -> DataFrame:
    """Total and filtered row counts of two copies of a dataset, and whether both pairs agree.

    The filtered counts come from ``where`` branches, so the predicate reaches each copy's scan
    (Parquet row-group and partition pruning apply); the four tagged branches are counted by one
    aggregate, without a join.
    """
    a, b = names
    tagged = [df.select(F.lit(tag).alias("_tag")) for tag, df in (
        (f"{a}_rows", first), (f"{a}_filtered", first.where(predicate)),
        (f"{b}_rows", second), (f"{b}_filtered", second.where(predicate)))]
    union = tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).unionByName(tagged[3])
    names_in_order = [f"{a}_rows", f"{b}_rows", f"{a}_filtered", f"{b}_filtered"]
    counts = union.agg(*[F.count_if(F.col("_tag") == F.lit(n)).alias(n) for n in names_in_order])
    return counts.withColumn(
        "consistent",
        (F.col(f"{a}_rows") == F.col(f"{b}_rows")) & (F.col(f"{a}_filtered") == F.col(f"{b}_filtered")))
