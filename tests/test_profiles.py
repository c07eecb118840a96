"""Profiles checked against exact counts and the stated bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.numbering import with_row_numbers
from tessera.plans import profiles
from table_checks import duck, sized_dir


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_distinct_drivers_within_five_percent(spark, size):
    mid_dir = sized_dir(size)
    got = {r.event_date: r.approx_drivers for r in profiles.approx_distinct_drivers(spark, mid_dir).collect()}
    exact = dict(duck(mid_dir, """SELECT CAST(timezone('UTC', event_timestamp) AS DATE), COUNT(DISTINCT driver_id)
        FROM driver_stats WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1""").rows)
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("size", ["odd", "sf0.1"])
def test_top_drivers_bounds(spark, size):
    odd_dir = sized_dir(size)
    got = {r.driver_id: r.approx_rows for r in profiles.approx_top_drivers(spark, odd_dir).collect()}
    counts = Counter(r.driver_id for r in profiles.driver_stats(spark, odd_dir).select("driver_id").collect()
                     if r.driver_id is not None)
    n = sum(counts.values())
    assert all(d in got for d, c in counts.items() if c > 0.05 * n)
    assert all(counts[d] >= 0.01 * n and abs(v - counts[d]) <= 0.01 * counts[d] for d, v in got.items())


def test_random_range_summary(spark, small_dir):
    rows = {r.column: r for r in profiles.random_range_describe(spark, small_dir).collect()}
    n = profiles.driver_stats(spark, small_dir).count()
    ids = rows["id"]
    assert (ids["count"], ids.min, ids.max) == (n, 0.0, n - 1.0)
    assert abs(ids.mean - (n - 1) / 2) < 1e-9 and abs(ids.stddev - math.sqrt(n * (n + 1) / 12)) < 1e-6
    rv, s = rows["random_value"], 1 / math.sqrt(n)
    assert rv["count"] == n and abs(rv.mean - 0.5) < 1.5 * s and abs(rv.stddev - 0.288675) < 0.7 * s
    assert rv.min < 10 / n and rv.max > 1 - 10 / n


def test_row_numbers_follow_a_sort(spark):
    n = 2_000_000
    df = spark.range(0, n, 1, 16).select(F.xxhash64("id").alias("v")).orderBy("v")
    numbered = with_row_numbers(df, "n")
    ordered = numbered.select("n", "v", F.lag("v").over(Window.partitionBy((F.col("n") / 1000).cast("int")).orderBy("n"))
                              .alias("before"))
    rows, distinct, low, high, wrong = ordered.agg(
        F.count("*"), F.count_distinct("n"), F.min("n"), F.max("n"), F.count_if(F.col("v") < F.col("before"))).first()
    assert (rows, distinct, low, high, wrong) == (n, n, 0, n - 1, 0)


def test_row_numbers_dense_whatever_partitioning(spark):
    for parts in (1, 3, 7):
        df = spark.range(0, 1000, 1, parts).selectExpr("id * 7 AS v")
        ids = sorted(r.id for r in with_row_numbers(df, "id").collect())
        assert ids == list(range(1000))
